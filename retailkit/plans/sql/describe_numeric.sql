-- Count, mean, sample deviation, minimum, interpolated quartiles and maximum of each numeric column.
SELECT 'quantity' AS column_name, count(quantity) AS count, avg(quantity) AS mean, stddev_samp(quantity) AS std,
       CAST(min(quantity) AS DOUBLE) AS min, quantile_cont(quantity, 0.25) AS p25, quantile_cont(quantity, 0.5) AS p50,
       quantile_cont(quantity, 0.75) AS p75, CAST(max(quantity) AS DOUBLE) AS max
FROM invoice_lines
UNION ALL
SELECT 'price', count(price), avg(price), stddev_samp(price), min(price), quantile_cont(price, 0.25),
       quantile_cont(price, 0.5), quantile_cont(price, 0.75), max(price)
FROM invoice_lines
UNION ALL
SELECT 'customer_id', count(customer_id), avg(customer_id), stddev_samp(customer_id), CAST(min(customer_id) AS DOUBLE),
       quantile_cont(customer_id, 0.25), quantile_cont(customer_id, 0.5), quantile_cont(customer_id, 0.75),
       CAST(max(customer_id) AS DOUBLE)
FROM invoice_lines
