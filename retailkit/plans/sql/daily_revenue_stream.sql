-- Daily revenue, distinct invoices and lines of first-delivery rows that arrived within three days
-- of the end of their invoice day, counting complete lines whose invoice has no capital C.
WITH firsts AS (
    SELECT batch_id, min(arrived_at) AS arrived_at FROM arriving_lines GROUP BY batch_id
),
kept AS (
    SELECT a.* FROM arriving_lines a JOIN firsts f ON a.batch_id = f.batch_id AND a.arrived_at = f.arrived_at
    WHERE a.invoice IS NOT NULL AND a.stock_code IS NOT NULL AND a.description IS NOT NULL
      AND a.quantity IS NOT NULL AND a.invoice_ts IS NOT NULL AND a.price IS NOT NULL AND NOT isnan(a.price)
      AND a.customer_id IS NOT NULL AND a.country IS NOT NULL AND strpos(a.invoice, 'C') = 0
      AND a.arrived_at <= CAST(CAST(a.invoice_ts AS DATE) AS TIMESTAMP) + INTERVAL 4 DAY
)
SELECT CAST(invoice_ts AS DATE) AS day,
       CAST(sum(CAST(quantity AS DECIMAL(12, 0)) * CAST(price AS DECIMAL(18, 8))) AS DOUBLE) AS revenue,
       count(DISTINCT invoice) AS invoices, count(*) AS lines
FROM kept GROUP BY 1
