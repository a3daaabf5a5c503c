-- Segment of each two-digit code from the lowest matching rule; the code itself when none matches.
WITH codes AS (
    SELECT CAST(a AS VARCHAR) || CAST(b AS VARCHAR) AS rfm_score
    FROM range(1, 6) t1(a), range(1, 6) t2(b)
),
m AS (
    SELECT c.rfm_score, min(r.rule_id) AS rule_id, arg_min(r.segment, r.rule_id) AS segment
    FROM codes c JOIN segment_rules r ON regexp_matches(c.rfm_score, r.pattern)
    GROUP BY c.rfm_score
)
SELECT c.rfm_score, CAST(m.rule_id AS INTEGER) AS rule_id, coalesce(m.segment, c.rfm_score) AS segment
FROM codes c LEFT JOIN m USING (rfm_score)
