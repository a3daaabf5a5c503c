-- Violations of each line rule, zero counts included.
SELECT * FROM (
    SELECT count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
           count(*) FILTER (WHERE description IS NULL) AS null_description,
           count(*) FILTER (WHERE strpos(invoice, 'C') > 0) AS cancellation,
           count(*) FILTER (WHERE starts_with(invoice, 'A')) AS adjustment,
           count(*) FILTER (WHERE quantity <= 0) AS non_positive_quantity,
           count(*) FILTER (WHERE price = 0) AS zero_price,
           count(*) FILTER (WHERE price < 0) AS negative_price,
           count(*) FILTER (WHERE invoice_ts > TIMESTAMP '2011-12-11 00:00:00') AS after_as_of,
           count(*) FILTER (WHERE invoice <> trim(invoice, E' \t\n\r\x0B\x0C') OR description <> trim(description, E' \t\n\r\x0B\x0C')
                             OR country <> trim(country, E' \t\n\r\x0B\x0C')) AS untrimmed_text
    FROM invoice_lines
) UNPIVOT (violations FOR rule IN (null_customer, null_description, cancellation, adjustment, non_positive_quantity,
                                  zero_price, negative_price, after_as_of, untrimmed_text))
