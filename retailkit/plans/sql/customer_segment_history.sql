-- Periods of successive monthly analysis times at which a customer has the same RFM segment.
WITH firsts AS (SELECT batch_id, min(arrived_at) AS arrived_at FROM arriving_lines GROUP BY batch_id),
merged AS (
    SELECT invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country FROM invoice_lines
    UNION ALL
    SELECT a.invoice, a.stock_code, a.description, a.quantity, a.invoice_ts, a.price, a.customer_id, a.country
    FROM arriving_lines a JOIN firsts f ON a.batch_id = f.batch_id AND a.arrived_at = f.arrived_at
),
times AS (SELECT unnest(generate_series(TIMESTAMP '2011-06-01', TIMESTAMP '2012-03-01', INTERVAL 1 MONTH)) AS as_of),
m AS (
    SELECT as_of, customer_id,
           CAST(floor(date_diff('microsecond', max(invoice_ts), as_of) / 86400000000.0) AS BIGINT) AS recency,
           count(DISTINCT invoice) AS frequency,
           CAST(sum(CAST(quantity AS DECIMAL(12, 0)) * CAST(price AS DECIMAL(18, 8))) AS DOUBLE) AS monetary
    FROM merged JOIN times ON invoice_ts < as_of
    WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL AND quantity IS NOT NULL
      AND price IS NOT NULL AND customer_id IS NOT NULL AND country IS NOT NULL AND strpos(invoice, 'C') = 0
    GROUP BY as_of, customer_id
),
k AS (SELECT * FROM m WHERE monetary > 0),
e AS (
    SELECT as_of, count(*) AS n, quantile_cont(recency, [0, 0.2, 0.4, 0.6, 0.8, 1]) AS re,
           quantile_cont(monetary, [0, 0.2, 0.4, 0.6, 0.8, 1]) AS me
    FROM k GROUP BY as_of
),
used AS (
    SELECT *, row_number() OVER (ORDER BY as_of) AS place, lead(as_of) OVER (ORDER BY as_of) AS next_time
    FROM e WHERE n >= 2 AND len(list_distinct(re)) = 6 AND len(list_distinct(me)) = 6
),
r AS (SELECT *, row_number() OVER (PARTITION BY as_of ORDER BY frequency, customer_id) AS fr FROM k),
coded AS (
    SELECT r.as_of, place, next_time, customer_id,
           CAST(5 - (CAST(recency > re[2] AS INT) + CAST(recency > re[3] AS INT) + CAST(recency > re[4] AS INT)
                   + CAST(recency > re[5] AS INT)) AS VARCHAR)
           || CAST(CAST(greatest(1, ((fr - 1) * 5 + n - 2) // (n - 1)) AS INT) AS VARCHAR) AS code
    FROM r JOIN used USING (as_of)
),
labels AS (
    SELECT code, arg_min(segment, rule_id) AS segment
    FROM (SELECT DISTINCT code FROM coded) JOIN segment_rules ON regexp_matches(code, pattern) GROUP BY code
),
runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY customer_id, segment ORDER BY place) AS run
    FROM coded JOIN labels USING (code)
)
SELECT customer_id, segment, CAST(min(as_of) AS DATE) AS valid_from, CAST(arg_max(struct_pack(t := next_time), place).t AS DATE) AS valid_to,
       CAST(count(*) AS INT) AS analysis_times
FROM runs GROUP BY customer_id, segment, run
