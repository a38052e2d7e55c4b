-- uses: silver_subscriptions, silver_opportunities
SELECT 'students' AS table_name, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(count(*) AS BIGINT) AS silver_rows,
       CAST(2 AS BIGINT) AS time_columns, CAST(count(*) FILTER (WHERE birth_date IS NOT NULL AND (CASE WHEN regexp_full_match(birth_date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(birth_date, 'T', ' ') AS TIMESTAMP) END) IS NULL) + count(*) FILTER (WHERE enrolled_at IS NOT NULL AND (CASE WHEN regexp_full_match(enrolled_at, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(enrolled_at, 'T', ' ') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS unparseable_values,
       CAST(0 AS BIGINT) AS repaired_rows FROM students
UNION ALL
SELECT 'courses' AS table_name, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(count(*) AS BIGINT) AS silver_rows,
       CAST(0 AS BIGINT) AS time_columns, CAST(0 AS BIGINT) AS unparseable_values,
       CAST(0 AS BIGINT) AS repaired_rows FROM courses
UNION ALL
SELECT 'enrollments' AS table_name, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(count(*) AS BIGINT) AS silver_rows,
       CAST(1 AS BIGINT) AS time_columns, CAST(count(*) FILTER (WHERE enrolled_at IS NOT NULL AND (CASE WHEN regexp_full_match(enrolled_at, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(enrolled_at, 'T', ' ') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS unparseable_values,
       CAST(0 AS BIGINT) AS repaired_rows FROM enrollments
UNION ALL
SELECT 'grades' AS table_name, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(count(*) AS BIGINT) AS silver_rows,
       CAST(1 AS BIGINT) AS time_columns, CAST(count(*) FILTER (WHERE graded_at IS NOT NULL AND (CASE WHEN regexp_full_match(graded_at, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(graded_at, 'T', ' ') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS unparseable_values,
       CAST(0 AS BIGINT) AS repaired_rows FROM grades
UNION ALL
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(count(*) AS BIGINT) AS silver_rows,
       CAST(1 AS BIGINT) AS time_columns, CAST(count(*) FILTER (WHERE created_at IS NOT NULL AND (CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(created_at, 'T', ' ') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS unparseable_values,
       CAST(0 AS BIGINT) AS repaired_rows FROM customers
UNION ALL
SELECT 'products' AS table_name, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(count(*) AS BIGINT) AS silver_rows,
       CAST(0 AS BIGINT) AS time_columns, CAST(0 AS BIGINT) AS unparseable_values,
       CAST(0 AS BIGINT) AS repaired_rows FROM products
UNION ALL
SELECT 'subscriptions' AS table_name, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(count(*) AS BIGINT) AS silver_rows,
       CAST(2 AS BIGINT) AS time_columns, CAST(count(*) FILTER (WHERE start_date IS NOT NULL AND (CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(start_date, 'T', ' ') AS TIMESTAMP) END) IS NULL) + count(*) FILTER (WHERE end_date IS NOT NULL AND (CASE WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(end_date, 'T', ' ') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS unparseable_values,
       (SELECT CAST(count(*) FILTER (WHERE NOT end_date_quality_valid) AS BIGINT) FROM silver_subscriptions) AS repaired_rows FROM subscriptions
UNION ALL
SELECT 'invoices' AS table_name, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(count(*) AS BIGINT) AS silver_rows,
       CAST(2 AS BIGINT) AS time_columns, CAST(count(*) FILTER (WHERE issued_at IS NOT NULL AND (CASE WHEN regexp_full_match(issued_at, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(issued_at, 'T', ' ') AS TIMESTAMP) END) IS NULL) + count(*) FILTER (WHERE due_at IS NOT NULL AND (CASE WHEN regexp_full_match(due_at, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(due_at, 'T', ' ') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS unparseable_values,
       CAST(0 AS BIGINT) AS repaired_rows FROM invoices
UNION ALL
SELECT 'invoice_items' AS table_name, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(count(*) AS BIGINT) AS silver_rows,
       CAST(0 AS BIGINT) AS time_columns, CAST(0 AS BIGINT) AS unparseable_values,
       CAST(0 AS BIGINT) AS repaired_rows FROM invoice_items
UNION ALL
SELECT 'payments' AS table_name, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(count(*) AS BIGINT) AS silver_rows,
       CAST(1 AS BIGINT) AS time_columns, CAST(count(*) FILTER (WHERE paid_at IS NOT NULL AND (CASE WHEN regexp_full_match(paid_at, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(paid_at, 'T', ' ') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS unparseable_values,
       CAST(0 AS BIGINT) AS repaired_rows FROM payments
UNION ALL
SELECT 'opportunities' AS table_name, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(count(*) AS BIGINT) AS silver_rows,
       CAST(2 AS BIGINT) AS time_columns, CAST(count(*) FILTER (WHERE created_at IS NOT NULL AND (CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(created_at, 'T', ' ') AS TIMESTAMP) END) IS NULL) + count(*) FILTER (WHERE close_date IS NOT NULL AND (CASE WHEN regexp_full_match(close_date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(close_date, 'T', ' ') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS unparseable_values,
       (SELECT CAST(count(*) FILTER (WHERE NOT close_date_quality_valid) AS BIGINT) FROM silver_opportunities) AS repaired_rows FROM opportunities
UNION ALL
SELECT 'activities' AS table_name, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(count(*) AS BIGINT) AS silver_rows,
       CAST(1 AS BIGINT) AS time_columns, CAST(count(*) FILTER (WHERE occurred_at IS NOT NULL AND (CASE WHEN regexp_full_match(occurred_at, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(occurred_at, 'T', ' ') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS unparseable_values,
       CAST(0 AS BIGINT) AS repaired_rows FROM activities
