-- Lines in 50 equal-width bins of unit price between the minimum and maximum price under 1000.
WITH v AS (SELECT price AS v FROM invoice_lines WHERE price IS NOT NULL AND price < 1000),
r AS (
    SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
           CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
    FROM v
),
w AS (SELECT lo, hi, (hi - lo) / 50 AS w FROM r WHERE lo IS NOT NULL),
k0 AS (SELECT v.v, w.lo, w.w, CAST(floor((v.v - w.lo) / w.w) AS INTEGER) + 1 AS k FROM v, w),
k1 AS (
    SELECT least(greatest(
        CASE WHEN v < lo + (k - 1) * w THEN k - 1 WHEN v >= lo + k * w AND k < 50 THEN k + 1 ELSE k END, 1), 50) AS bin
    FROM k0
),
counts AS (SELECT bin, count(*) AS lines FROM k1 GROUP BY bin)
SELECT CAST(b.bin AS INTEGER) AS bin, w.lo + (b.bin - 1) * w.w AS lower, w.lo + b.bin * w.w AS upper,
       coalesce(c.lines, 0) AS lines
FROM (SELECT unnest(range(1, 51)) AS bin) b CROSS JOIN w LEFT JOIN counts c ON c.bin = b.bin
