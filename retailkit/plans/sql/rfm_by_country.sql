-- Customers segmented within each exact country text at 2011-12-11 00:00, scored against the
-- country's own interpolated quintiles; countries with coinciding edges are left out.
WITH clean AS (
    SELECT * FROM invoice_lines
    WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
      AND quantity IS NOT NULL AND invoice_ts IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
      AND customer_id IS NOT NULL AND country IS NOT NULL AND strpos(invoice, 'C') = 0
),
m AS (
    SELECT country, customer_id,
           CAST(floor(date_diff('microsecond', max(invoice_ts), TIMESTAMP '2011-12-11 00:00:00')
                      / 86400000000.0) AS BIGINT) AS recency,
           count(DISTINCT invoice) AS frequency,
           CAST(sum(CAST(quantity AS DECIMAL(12, 0)) * CAST(price AS DECIMAL(18, 8))) AS DOUBLE) AS monetary
    FROM clean GROUP BY country, customer_id
),
k AS (SELECT * FROM m WHERE monetary > 0),
e AS (
    SELECT country, count(*) AS n,
           quantile_cont(recency, [0, 0.2, 0.4, 0.6, 0.8, 1]) AS re,
           quantile_cont(monetary, [0, 0.2, 0.4, 0.6, 0.8, 1]) AS me
    FROM k GROUP BY country
),
ok AS (SELECT * FROM e WHERE n >= 2 AND len(list_distinct(re)) = 6 AND len(list_distinct(me)) = 6),
r AS (SELECT k.*, row_number() OVER (PARTITION BY country ORDER BY frequency, customer_id) AS fr FROM k),
s AS (
    SELECT r.country, r.customer_id, r.recency, r.frequency, r.monetary,
           CAST(5 - (CAST(r.recency > e.re[2] AS INT) + CAST(r.recency > e.re[3] AS INT)
                   + CAST(r.recency > e.re[4] AS INT) + CAST(r.recency > e.re[5] AS INT)) AS INT) AS recency_score,
           CAST(greatest(1, ((r.fr - 1) * 5 + e.n - 2) // (e.n - 1)) AS INT) AS frequency_score,
           CAST(1 + CAST(r.monetary > e.me[2] AS INT) + CAST(r.monetary > e.me[3] AS INT)
                  + CAST(r.monetary > e.me[4] AS INT) + CAST(r.monetary > e.me[5] AS INT) AS INT) AS monetary_score
    FROM r JOIN ok e USING (country)
),
coded AS (SELECT *, CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) AS rfm_score FROM s),
labels AS (
    SELECT c.rfm_score, arg_min(g.segment, g.rule_id) AS segment
    FROM (SELECT DISTINCT rfm_score FROM coded) c
    JOIN segment_rules g ON regexp_matches(c.rfm_score, g.pattern)
    GROUP BY c.rfm_score
)
SELECT c.country, c.customer_id, c.recency, c.frequency, c.monetary, c.recency_score, c.frequency_score,
       c.monetary_score, coalesce(l.segment, c.rfm_score) AS segment
FROM coded c LEFT JOIN labels l USING (rfm_score)
