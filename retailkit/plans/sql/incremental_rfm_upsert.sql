-- Per-customer purchase summary over the line table plus the earliest delivery of each batch,
-- counting lines without nulls and without a capital C in the invoice.
WITH firsts AS (
    SELECT batch_id, min(arrived_at) AS arrived_at FROM arriving_lines GROUP BY batch_id
),
merged AS (
    SELECT CAST(NULL AS BIGINT) AS batch_id, invoice, stock_code, description, quantity, invoice_ts,
           price, customer_id, country
    FROM invoice_lines
    UNION ALL
    SELECT a.batch_id, a.invoice, a.stock_code, a.description, a.quantity, a.invoice_ts,
           a.price, a.customer_id, a.country
    FROM arriving_lines a JOIN firsts f ON a.batch_id = f.batch_id AND a.arrived_at = f.arrived_at
),
kept AS (
    SELECT * FROM merged
    WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
      AND quantity IS NOT NULL AND invoice_ts IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
      AND customer_id IS NOT NULL AND country IS NOT NULL AND strpos(invoice, 'C') = 0
)
SELECT customer_id,
       min(invoice_ts) AS first_purchase_ts,
       max(invoice_ts) AS last_purchase_ts,
       count(DISTINCT invoice) AS frequency,
       CAST(sum(CAST(quantity AS DECIMAL(12, 0)) * CAST(price AS DECIMAL(18, 8))) AS DOUBLE) AS monetary,
       max(batch_id) AS last_batch_id
FROM kept
GROUP BY customer_id
