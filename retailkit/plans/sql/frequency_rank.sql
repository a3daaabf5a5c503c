-- Tie-free ascending rank of customers by invoice count, then customer id.
WITH clean AS (
    SELECT * FROM invoice_lines WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL AND quantity IS NOT NULL AND invoice_ts IS NOT NULL AND price IS NOT NULL AND customer_id IS NOT NULL AND country IS NOT NULL AND strpos(invoice, 'C') = 0
),
kept AS (
    SELECT * FROM (
        SELECT customer_id,
               CAST(floor(date_diff('microsecond', max(invoice_ts), TIMESTAMP '2011-12-11 00:00:00')
                          / 86400000000.0) AS BIGINT) AS recency,
               count(DISTINCT invoice) AS frequency,
               CAST(sum(CAST(quantity AS DECIMAL(12, 0)) * CAST(price AS DECIMAL(18, 8))) AS DOUBLE) AS monetary
        FROM clean GROUP BY customer_id
    ) WHERE monetary > 0
),
edges AS (
    SELECT quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS re,
           quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS me, count(*) AS n
    FROM kept
),
scored AS (
    SELECT r.*,
           CAST(5 - (CAST(r.recency > e.re[1] AS INT) + CAST(r.recency > e.re[2] AS INT)
                   + CAST(r.recency > e.re[3] AS INT) + CAST(r.recency > e.re[4] AS INT)) AS INT) AS recency_score,
           CAST(greatest(1, ((r.frequency_rank - 1) * 5 + e.n - 2) // (e.n - 1)) AS INT) AS frequency_score,
           CAST(1 + CAST(r.monetary > e.me[1] AS INT) + CAST(r.monetary > e.me[2] AS INT)
                  + CAST(r.monetary > e.me[3] AS INT) + CAST(r.monetary > e.me[4] AS INT) AS INT) AS monetary_score
    FROM (SELECT k.*, row_number() OVER (ORDER BY frequency, customer_id) AS frequency_rank FROM kept k) r
    CROSS JOIN edges e
)
SELECT customer_id, frequency, frequency_rank AS rank FROM scored
