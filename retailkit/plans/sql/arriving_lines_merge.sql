-- The line table plus, for each delivered batch, the rows of its earliest delivery.
WITH firsts AS (
    SELECT batch_id, min(arrived_at) AS arrived_at FROM arriving_lines GROUP BY batch_id
)
SELECT CAST(NULL AS BIGINT) AS batch_id, invoice, stock_code, description, quantity, invoice_ts,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price, customer_id, country
FROM invoice_lines
UNION ALL
SELECT a.batch_id, a.invoice, a.stock_code, a.description, a.quantity, a.invoice_ts,
       CASE WHEN isnan(a.price) THEN NULL ELSE a.price END AS price, a.customer_id, a.country
FROM arriving_lines a JOIN firsts f ON a.batch_id = f.batch_id AND a.arrived_at = f.arrived_at
