SELECT 'students' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM students)) AS BIGINT) AS duplicate_rows FROM students
UNION ALL
SELECT 'courses' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM courses)) AS BIGINT) AS duplicate_rows FROM courses
UNION ALL
SELECT 'enrollments' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM enrollments)) AS BIGINT) AS duplicate_rows FROM enrollments
UNION ALL
SELECT 'grades' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM grades)) AS BIGINT) AS duplicate_rows FROM grades
UNION ALL
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS BIGINT) AS duplicate_rows FROM customers
UNION ALL
SELECT 'products' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS BIGINT) AS duplicate_rows FROM products
UNION ALL
SELECT 'subscriptions' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM subscriptions)) AS BIGINT) AS duplicate_rows FROM subscriptions
UNION ALL
SELECT 'invoices' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoices)) AS BIGINT) AS duplicate_rows FROM invoices
UNION ALL
SELECT 'invoice_items' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_items)) AS BIGINT) AS duplicate_rows FROM invoice_items
UNION ALL
SELECT 'payments' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS BIGINT) AS duplicate_rows FROM payments
UNION ALL
SELECT 'opportunities' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM opportunities)) AS BIGINT) AS duplicate_rows FROM opportunities
UNION ALL
SELECT 'activities' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activities)) AS BIGINT) AS duplicate_rows FROM activities
