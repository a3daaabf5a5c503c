-- Pairs of goods in at least 1% of all baskets that occur together more often than by chance.
WITH items AS (
    SELECT DISTINCT invoice, stock_code FROM invoice_lines
    WHERE strpos(invoice, 'C') = 0 AND quantity > 0 AND regexp_matches(stock_code, '^[0-9]{5}')
),
total AS (SELECT count(DISTINCT invoice) AS n FROM items),
sold AS (SELECT stock_code, count(*) AS baskets FROM items GROUP BY stock_code),
pairs AS (
    SELECT a.stock_code AS product_a, b.stock_code AS product_b, count(*) AS baskets_both
    FROM items a JOIN items b ON a.invoice = b.invoice AND a.stock_code < b.stock_code
    GROUP BY a.stock_code, b.stock_code
)
SELECT product_a, product_b, a.baskets AS baskets_a, b.baskets AS baskets_b, baskets_both,
       baskets_both / n AS support, baskets_both / a.baskets AS confidence_ab, baskets_both / b.baskets AS confidence_ba,
       n * baskets_both / (a.baskets * b.baskets) AS lift
FROM pairs JOIN sold a ON a.stock_code = product_a JOIN sold b ON b.stock_code = product_b, total
WHERE 100 * baskets_both >= n AND n * baskets_both > a.baskets * b.baskets
