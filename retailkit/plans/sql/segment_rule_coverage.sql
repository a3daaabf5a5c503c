-- Rules matching each two-digit code, and the lowest of them.
WITH codes AS (
    SELECT CAST(a AS VARCHAR) || CAST(b AS VARCHAR) AS rfm_score
    FROM range(1, 6) t1(a), range(1, 6) t2(b)
)
SELECT c.rfm_score, CAST(count(r.rule_id) AS INTEGER) AS matches, CAST(min(r.rule_id) AS INTEGER) AS first_rule_id
FROM codes c LEFT JOIN segment_rules r ON regexp_matches(c.rfm_score, r.pattern)
GROUP BY c.rfm_score
