-- Segmentation at every snapshot's analysis time (and country when set), over the line table
-- plus the earliest delivery of each batch, using only lines dated before the analysis time.
WITH firsts AS (
    SELECT batch_id, min(arrived_at) AS arrived_at FROM arriving_lines GROUP BY batch_id
),
merged AS (
    SELECT invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country FROM invoice_lines
    UNION ALL
    SELECT a.invoice, a.stock_code, a.description, a.quantity, a.invoice_ts, a.price, a.customer_id, a.country
    FROM arriving_lines a JOIN firsts f ON a.batch_id = f.batch_id AND a.arrived_at = f.arrived_at
),
clean AS (
    SELECT s.snapshot_id, s.as_of, l.*
    FROM merged l JOIN snapshots s
      ON l.invoice_ts < s.as_of AND (s.country IS NULL OR l.country = s.country)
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
    SELECT r.snapshot_id, r.customer_id, r.recency, r.frequency, r.monetary,
           CAST(5 - (CAST(r.recency > e.re[2] AS INT) + CAST(r.recency > e.re[3] AS INT)
                   + CAST(r.recency > e.re[4] AS INT) + CAST(r.recency > e.re[5] AS INT)) AS INT) AS recency_score,
           CAST(greatest(1, ((r.fr - 1) * 5 + e.n - 2) // (e.n - 1)) AS INT) AS frequency_score,
           CAST(1 + CAST(r.monetary > e.me[2] AS INT) + CAST(r.monetary > e.me[3] AS INT)
                  + CAST(r.monetary > e.me[4] AS INT) + CAST(r.monetary > e.me[5] AS INT) AS INT) AS monetary_score
    FROM r JOIN ok e USING (snapshot_id)
),
coded AS (SELECT *, CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) AS rfm_score FROM s),
labels AS (
    SELECT c.rfm_score, arg_min(g.segment, g.rule_id) AS segment
    FROM (SELECT DISTINCT rfm_score FROM coded) c
    JOIN segment_rules g ON regexp_matches(c.rfm_score, g.pattern)
    GROUP BY c.rfm_score
)
SELECT c.snapshot_id, c.customer_id, c.recency, c.frequency, c.monetary, c.recency_score, c.frequency_score,
       c.monetary_score, coalesce(l.segment, c.rfm_score) AS segment
FROM coded c LEFT JOIN labels l USING (rfm_score)
