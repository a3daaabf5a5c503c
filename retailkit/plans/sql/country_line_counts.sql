-- Lines, distinct invoices and distinct customers per exact country text.
SELECT country, count(*) AS lines, count(DISTINCT invoice) AS invoices, count(DISTINCT customer_id) AS customers
FROM invoice_lines GROUP BY country
