-- Customers by month of first purchase, and how many still buy in each later month.
WITH clean AS (
    SELECT customer_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS month,
           CAST(quantity AS DECIMAL(12, 0)) * CAST(price AS DECIMAL(18, 8)) AS spend
    FROM invoice_lines
    WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL AND quantity IS NOT NULL
      AND invoice_ts IS NOT NULL AND price IS NOT NULL AND customer_id IS NOT NULL AND country IS NOT NULL
      AND strpos(invoice, 'C') = 0
),
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM clean GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month),
grid AS (
    SELECT cohort_month, cohort_size, unnest(range(0, date_diff('month', cohort_month, (SELECT max(month) FROM clean)) + 1)) AS month_number
    FROM sizes
),
active AS (
    SELECT cohort_month, date_diff('month', cohort_month, month) AS month_number,
           count(DISTINCT customer_id) AS active_customers, CAST(sum(spend) AS DOUBLE) AS revenue
    FROM clean JOIN firsts USING (customer_id) GROUP BY ALL
)
SELECT cohort_month, CAST(month_number AS INT) AS month_number, cohort_size, coalesce(active_customers, 0) AS active_customers,
       coalesce(active_customers, 0) / cohort_size AS retention, coalesce(revenue, 0) AS revenue
FROM grid LEFT JOIN active USING (cohort_month, month_number)
