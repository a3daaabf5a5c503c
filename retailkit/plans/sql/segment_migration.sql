-- Customers per pair of segments at 2011-06-01 and at 2011-12-11, each time segmenting only
-- lines dated before it; 'none' stands for a customer not segmented at that time.
WITH times AS (
    SELECT * FROM (VALUES (0, TIMESTAMP '2011-06-01 00:00:00'), (1, TIMESTAMP '2011-12-11 00:00:00')) t(snapshot_id, as_of)
),
clean AS (
    SELECT t.snapshot_id, t.as_of, l.*
    FROM invoice_lines l JOIN times t ON l.invoice_ts < t.as_of
    WHERE l.invoice IS NOT NULL AND l.stock_code IS NOT NULL AND l.description IS NOT NULL
      AND l.quantity IS NOT NULL AND l.invoice_ts IS NOT NULL AND l.price IS NOT NULL AND NOT isnan(l.price)
      AND l.customer_id IS NOT NULL AND l.country IS NOT NULL AND strpos(l.invoice, 'C') = 0
),
m AS (
    SELECT snapshot_id, customer_id,
           CAST(floor(date_diff('microsecond', max(invoice_ts), any_value(as_of)) / 86400000000.0) AS BIGINT) AS recency,
           count(DISTINCT invoice) AS frequency,
           CAST(sum(CAST(quantity AS DECIMAL(12, 0)) * CAST(price AS DECIMAL(18, 8))) AS DOUBLE) AS monetary
    FROM clean GROUP BY snapshot_id, customer_id
),
k AS (SELECT * FROM m WHERE monetary > 0),
e AS (
    SELECT snapshot_id, count(*) AS n,
           quantile_cont(recency, [0, 0.2, 0.4, 0.6, 0.8, 1]) AS re,
           quantile_cont(monetary, [0, 0.2, 0.4, 0.6, 0.8, 1]) AS me
    FROM k GROUP BY snapshot_id
),
ok AS (SELECT * FROM e WHERE n >= 2 AND len(list_distinct(re)) = 6 AND len(list_distinct(me)) = 6),
r AS (SELECT k.*, row_number() OVER (PARTITION BY snapshot_id ORDER BY frequency, customer_id) AS fr FROM k),
s AS (
    SELECT r.snapshot_id, r.customer_id,
           CAST(5 - (CAST(r.recency > e.re[2] AS INT) + CAST(r.recency > e.re[3] AS INT)
                   + CAST(r.recency > e.re[4] AS INT) + CAST(r.recency > e.re[5] AS INT)) AS VARCHAR)
           || CAST(greatest(1, ((r.fr - 1) * 5 + e.n - 2) // (e.n - 1)) AS VARCHAR) AS rfm_score
    FROM r JOIN ok e USING (snapshot_id)
),
labels AS (
    SELECT c.rfm_score, arg_min(g.segment, g.rule_id) AS segment
    FROM (SELECT DISTINCT rfm_score FROM s) c
    JOIN segment_rules g ON regexp_matches(c.rfm_score, g.pattern)
    GROUP BY c.rfm_score
),
seg AS (
    SELECT s.snapshot_id, s.customer_id, coalesce(l.segment, s.rfm_score) AS segment
    FROM s LEFT JOIN labels l USING (rfm_score)
),
pairs AS (
    SELECT coalesce(b.segment, 'none') AS from_segment, coalesce(a.segment, 'none') AS to_segment
    FROM (SELECT * FROM seg WHERE snapshot_id = 0) b
    FULL OUTER JOIN (SELECT * FROM seg WHERE snapshot_id = 1) a USING (customer_id)
)
SELECT from_segment, to_segment, count(*) AS customers FROM pairs GROUP BY ALL
