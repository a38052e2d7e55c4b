SELECT *, invalid_rows = 0 AS is_valid FROM (
SELECT 'invoice_items' AS table_name, 'unit_price' AS column_name, CAST(0.0 AS DOUBLE) AS min_allowed,
       CAST(NULL AS DOUBLE) AS max_allowed, CAST(count(*) FILTER (WHERE unit_price IS NULL OR unit_price < 0.0) AS BIGINT) AS invalid_rows FROM invoice_items
UNION ALL
SELECT 'invoice_items' AS table_name, 'line_total' AS column_name, CAST(0.0 AS DOUBLE) AS min_allowed,
       CAST(NULL AS DOUBLE) AS max_allowed, CAST(count(*) FILTER (WHERE line_total IS NULL OR line_total < 0.0) AS BIGINT) AS invalid_rows FROM invoice_items
UNION ALL
SELECT 'invoices' AS table_name, 'total' AS column_name, CAST(0.0 AS DOUBLE) AS min_allowed,
       CAST(NULL AS DOUBLE) AS max_allowed, CAST(count(*) FILTER (WHERE total IS NULL OR total < 0.0) AS BIGINT) AS invalid_rows FROM invoices
UNION ALL
SELECT 'payments' AS table_name, 'amount' AS column_name, CAST(0.0 AS DOUBLE) AS min_allowed,
       CAST(NULL AS DOUBLE) AS max_allowed, CAST(count(*) FILTER (WHERE amount IS NULL OR amount < 0.0) AS BIGINT) AS invalid_rows FROM payments
UNION ALL
SELECT 'products' AS table_name, 'monthly_price' AS column_name, CAST(0.0 AS DOUBLE) AS min_allowed,
       CAST(NULL AS DOUBLE) AS max_allowed, CAST(count(*) FILTER (WHERE monthly_price IS NULL OR monthly_price < 0.0) AS BIGINT) AS invalid_rows FROM products
UNION ALL
SELECT 'opportunities' AS table_name, 'amount' AS column_name, CAST(0.0 AS DOUBLE) AS min_allowed,
       CAST(NULL AS DOUBLE) AS max_allowed, CAST(count(*) FILTER (WHERE amount IS NULL OR amount < 0.0) AS BIGINT) AS invalid_rows FROM opportunities
UNION ALL
SELECT 'invoice_items' AS table_name, 'quantity' AS column_name, CAST(1.0 AS DOUBLE) AS min_allowed,
       CAST(NULL AS DOUBLE) AS max_allowed, CAST(count(*) FILTER (WHERE quantity IS NULL OR quantity < 1.0) AS BIGINT) AS invalid_rows FROM invoice_items
UNION ALL
SELECT 'courses' AS table_name, 'credits' AS column_name, CAST(1.0 AS DOUBLE) AS min_allowed,
       CAST(NULL AS DOUBLE) AS max_allowed, CAST(count(*) FILTER (WHERE credits IS NULL OR credits < 1.0) AS BIGINT) AS invalid_rows FROM courses
UNION ALL
SELECT 'grades' AS table_name, 'score' AS column_name, CAST(0.0 AS DOUBLE) AS min_allowed,
       CAST(100.0 AS DOUBLE) AS max_allowed, CAST(count(*) FILTER (WHERE score IS NULL OR score < 0.0 OR score > 100.0) AS BIGINT) AS invalid_rows FROM grades
UNION ALL
SELECT 'grades' AS table_name, 'weight' AS column_name, CAST(0.0 AS DOUBLE) AS min_allowed,
       CAST(1.0 AS DOUBLE) AS max_allowed, CAST(count(*) FILTER (WHERE weight IS NULL OR weight < 0.0 OR weight > 1.0) AS BIGINT) AS invalid_rows FROM grades
)
