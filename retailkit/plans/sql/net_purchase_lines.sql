-- Purchases of a customer, product and price form a stack that cancellations take units off.
-- A purchase keeps the units below the lowest height its stack reaches from then on.
WITH moves AS (
    SELECT *, customer_id IS NOT NULL AND stock_code IS NOT NULL AND price IS NOT NULL AND invoice_ts IS NOT NULL AS named
    FROM invoice_lines
    WHERE (coalesce(strpos(invoice, 'C'), 0) > 0 AND quantity < 0) OR (coalesce(strpos(invoice, 'C'), 0) = 0 AND quantity > 0)
),
turns AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id, stock_code, price
        ORDER BY invoice_ts, quantity < 0, invoice NULLS FIRST, quantity, description NULLS FIRST, country NULLS FIRST) AS turn
    FROM moves WHERE named
),
sums AS (SELECT *, sum(quantity) OVER (PARTITION BY customer_id, stock_code, price ORDER BY turn) AS total FROM turns),
floors AS (
    SELECT *, least(0, min(total) OVER (PARTITION BY customer_id, stock_code, price ORDER BY turn)) AS low,
           least(0, min(total) OVER (PARTITION BY customer_id, stock_code, price ORDER BY turn
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS low_before
    FROM sums
),
heights AS (
    SELECT *, min(total - low) OVER (PARTITION BY customer_id, stock_code, price ORDER BY turn
                                     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS lowest
    FROM floors
),
kept AS (
    SELECT invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country,
           CAST(greatest(0, lowest - (total - quantity - coalesce(low_before, 0))) AS BIGINT) AS net_quantity
    FROM heights WHERE quantity > 0
    UNION ALL
    SELECT invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country, quantity
    FROM moves WHERE NOT named AND quantity > 0
)
SELECT invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country,
       quantity - net_quantity AS cancelled_quantity, net_quantity
FROM kept
