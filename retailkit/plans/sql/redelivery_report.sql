-- Batches that arrived more than once, with the row counts of the first delivery and of all.
WITH per AS (
    SELECT batch_id, arrived_at, count(*) AS n FROM arriving_lines GROUP BY batch_id, arrived_at
)
SELECT batch_id,
       count(*) AS deliveries,
       min(arrived_at) AS first_arrived_at,
       arg_min(n, arrived_at) AS rows_first,
       sum(n)::BIGINT AS rows_total
FROM per
GROUP BY batch_id
HAVING count(*) > 1
