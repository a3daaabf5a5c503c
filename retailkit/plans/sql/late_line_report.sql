-- First-delivery lines by calendar days from invoice day to arrival day.
WITH firsts AS (
    SELECT batch_id, min(arrived_at) AS arrived_at FROM arriving_lines GROUP BY batch_id
),
rows AS (
    SELECT a.* FROM arriving_lines a JOIN firsts f ON a.batch_id = f.batch_id AND a.arrived_at = f.arrived_at
)
SELECT CAST(date_diff('day', CAST(invoice_ts AS DATE), CAST(arrived_at AS DATE)) AS INTEGER) AS delay_days,
       count(*) AS lines,
       count(DISTINCT invoice) AS invoices
FROM rows
GROUP BY 1
