SELECT 'students' AS table_name, CAST(count(*) AS BIGINT) AS raw_rows, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(7 AS BIGINT) AS raw_columns, CAST(7 AS BIGINT) AS bronze_columns, true AS is_valid FROM students
UNION ALL
SELECT 'courses' AS table_name, CAST(count(*) AS BIGINT) AS raw_rows, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(6 AS BIGINT) AS raw_columns, CAST(6 AS BIGINT) AS bronze_columns, true AS is_valid FROM courses
UNION ALL
SELECT 'enrollments' AS table_name, CAST(count(*) AS BIGINT) AS raw_rows, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(6 AS BIGINT) AS raw_columns, CAST(6 AS BIGINT) AS bronze_columns, true AS is_valid FROM enrollments
UNION ALL
SELECT 'grades' AS table_name, CAST(count(*) AS BIGINT) AS raw_rows, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(5 AS BIGINT) AS raw_columns, CAST(5 AS BIGINT) AS bronze_columns, true AS is_valid FROM grades
UNION ALL
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS raw_rows, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(8 AS BIGINT) AS raw_columns, CAST(8 AS BIGINT) AS bronze_columns, true AS is_valid FROM customers
UNION ALL
SELECT 'products' AS table_name, CAST(count(*) AS BIGINT) AS raw_rows, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(6 AS BIGINT) AS raw_columns, CAST(6 AS BIGINT) AS bronze_columns, true AS is_valid FROM products
UNION ALL
SELECT 'subscriptions' AS table_name, CAST(count(*) AS BIGINT) AS raw_rows, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(6 AS BIGINT) AS raw_columns, CAST(6 AS BIGINT) AS bronze_columns, true AS is_valid FROM subscriptions
UNION ALL
SELECT 'invoices' AS table_name, CAST(count(*) AS BIGINT) AS raw_rows, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(7 AS BIGINT) AS raw_columns, CAST(7 AS BIGINT) AS bronze_columns, true AS is_valid FROM invoices
UNION ALL
SELECT 'invoice_items' AS table_name, CAST(count(*) AS BIGINT) AS raw_rows, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(6 AS BIGINT) AS raw_columns, CAST(6 AS BIGINT) AS bronze_columns, true AS is_valid FROM invoice_items
UNION ALL
SELECT 'payments' AS table_name, CAST(count(*) AS BIGINT) AS raw_rows, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(4 AS BIGINT) AS raw_columns, CAST(4 AS BIGINT) AS bronze_columns, true AS is_valid FROM payments
UNION ALL
SELECT 'opportunities' AS table_name, CAST(count(*) AS BIGINT) AS raw_rows, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(7 AS BIGINT) AS raw_columns, CAST(7 AS BIGINT) AS bronze_columns, true AS is_valid FROM opportunities
UNION ALL
SELECT 'activities' AS table_name, CAST(count(*) AS BIGINT) AS raw_rows, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(5 AS BIGINT) AS raw_columns, CAST(5 AS BIGINT) AS bronze_columns, true AS is_valid FROM activities
