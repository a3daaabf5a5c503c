-- Per-customer latest purchase, distinct invoices and spend over the first delivery of each batch,
-- counting complete lines whose invoice has no capital C; late rows count too.
WITH firsts AS (
    SELECT batch_id, min(arrived_at) AS arrived_at FROM arriving_lines GROUP BY batch_id
),
kept AS (
    SELECT a.* FROM arriving_lines a JOIN firsts f ON a.batch_id = f.batch_id AND a.arrived_at = f.arrived_at
    WHERE a.invoice IS NOT NULL AND a.stock_code IS NOT NULL AND a.description IS NOT NULL
      AND a.quantity IS NOT NULL AND a.invoice_ts IS NOT NULL AND a.price IS NOT NULL AND NOT isnan(a.price)
      AND a.customer_id IS NOT NULL AND a.country IS NOT NULL AND strpos(a.invoice, 'C') = 0
)
SELECT customer_id, max(invoice_ts) AS last_purchase_ts, count(DISTINCT invoice) AS frequency,
       CAST(sum(CAST(quantity AS DECIMAL(12, 0)) * CAST(price AS DECIMAL(18, 8))) AS DOUBLE) AS monetary
FROM kept GROUP BY customer_id
