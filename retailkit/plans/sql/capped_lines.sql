-- Lifetime-value lines with quantity and price clamped to their fences, and the capped revenue.
WITH clean AS (
    SELECT * FROM invoice_lines
    WHERE country = 'United Kingdom' AND invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL AND quantity IS NOT NULL AND invoice_ts IS NOT NULL AND price IS NOT NULL AND customer_id IS NOT NULL AND country IS NOT NULL AND strpos(invoice, 'C') = 0 AND quantity > 0
),
q AS (
    SELECT quantile_cont(quantity, [0.01, 0.99]) AS qq, quantile_cont(price, [0.01, 0.99]) AS pq FROM clean
),
f AS (
    SELECT qq[1] - 1.5 * (qq[2] - qq[1]) AS q_lo, qq[2] + 1.5 * (qq[2] - qq[1]) AS q_hi,
           pq[1] - 1.5 * (pq[2] - pq[1]) AS p_lo, pq[2] + 1.5 * (pq[2] - pq[1]) AS p_hi
    FROM q
),
capped AS (
    SELECT c.invoice, c.stock_code, c.description,
           CASE WHEN c.quantity < f.q_lo THEN f.q_lo WHEN c.quantity > f.q_hi THEN f.q_hi ELSE CAST(c.quantity AS DOUBLE) END AS quantity,
           c.invoice_ts,
           CASE WHEN c.price < f.p_lo THEN f.p_lo WHEN c.price > f.p_hi THEN f.p_hi ELSE c.price END AS price,
           c.customer_id, c.country
    FROM clean c CROSS JOIN f
),
lifetime AS (
    SELECT customer_id,
           CAST(floor(date_diff('microsecond', min(invoice_ts), max(invoice_ts)) / 86400000000.0) AS BIGINT) AS recency_days,
           CAST(floor(date_diff('microsecond', min(invoice_ts), TIMESTAMP '2011-12-11 00:00:00') / 86400000000.0) AS BIGINT) AS tenure_days,
           count(DISTINCT invoice) AS frequency,
           CAST(sum(CAST(quantity * price AS DECIMAL(30, 8))) AS DOUBLE) AS monetary
    FROM capped GROUP BY customer_id
),
inputs AS (
    SELECT customer_id, recency_days / 7.0 AS recency, tenure_days / 7.0 AS tenure, frequency,
           monetary / frequency AS monetary
    FROM lifetime WHERE monetary / frequency > 0 AND frequency > 1
)
SELECT *, quantity * price AS total_price FROM capped
