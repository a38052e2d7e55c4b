SELECT table_name, bronze_rows, silver_rows, silver_rows - bronze_rows AS difference, silver_rows = bronze_rows AS is_valid FROM (
SELECT 'students' AS table_name, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(count(*) AS BIGINT) AS silver_rows FROM students
UNION ALL
SELECT 'courses' AS table_name, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(count(*) AS BIGINT) AS silver_rows FROM courses
UNION ALL
SELECT 'enrollments' AS table_name, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(count(*) AS BIGINT) AS silver_rows FROM enrollments
UNION ALL
SELECT 'grades' AS table_name, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(count(*) AS BIGINT) AS silver_rows FROM grades
UNION ALL
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(count(*) AS BIGINT) AS silver_rows FROM customers
UNION ALL
SELECT 'products' AS table_name, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(count(*) AS BIGINT) AS silver_rows FROM products
UNION ALL
SELECT 'subscriptions' AS table_name, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(count(*) AS BIGINT) AS silver_rows FROM subscriptions
UNION ALL
SELECT 'invoices' AS table_name, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(count(*) AS BIGINT) AS silver_rows FROM invoices
UNION ALL
SELECT 'invoice_items' AS table_name, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(count(*) AS BIGINT) AS silver_rows FROM invoice_items
UNION ALL
SELECT 'payments' AS table_name, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(count(*) AS BIGINT) AS silver_rows FROM payments
UNION ALL
SELECT 'opportunities' AS table_name, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(count(*) AS BIGINT) AS silver_rows FROM opportunities
UNION ALL
SELECT 'activities' AS table_name, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(count(*) AS BIGINT) AS silver_rows FROM activities
)
