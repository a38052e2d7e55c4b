SELECT *, invalid_rows = 0 AS is_valid FROM (
SELECT 'students' AS table_name, 'birth_date' AS column_name, CAST(count(birth_date) AS BIGINT) AS non_null_values,
       CAST(count(*) FILTER (WHERE birth_date IS NOT NULL AND (CASE WHEN regexp_full_match(birth_date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(birth_date, 'T', ' ') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS invalid_rows FROM students
UNION ALL
SELECT 'students' AS table_name, 'enrolled_at' AS column_name, CAST(count(enrolled_at) AS BIGINT) AS non_null_values,
       CAST(count(*) FILTER (WHERE enrolled_at IS NOT NULL AND (CASE WHEN regexp_full_match(enrolled_at, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(enrolled_at, 'T', ' ') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS invalid_rows FROM students
UNION ALL
SELECT 'enrollments' AS table_name, 'enrolled_at' AS column_name, CAST(count(enrolled_at) AS BIGINT) AS non_null_values,
       CAST(count(*) FILTER (WHERE enrolled_at IS NOT NULL AND (CASE WHEN regexp_full_match(enrolled_at, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(enrolled_at, 'T', ' ') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS invalid_rows FROM enrollments
UNION ALL
SELECT 'grades' AS table_name, 'graded_at' AS column_name, CAST(count(graded_at) AS BIGINT) AS non_null_values,
       CAST(count(*) FILTER (WHERE graded_at IS NOT NULL AND (CASE WHEN regexp_full_match(graded_at, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(graded_at, 'T', ' ') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS invalid_rows FROM grades
UNION ALL
SELECT 'customers' AS table_name, 'created_at' AS column_name, CAST(count(created_at) AS BIGINT) AS non_null_values,
       CAST(count(*) FILTER (WHERE created_at IS NOT NULL AND (CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(created_at, 'T', ' ') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS invalid_rows FROM customers
UNION ALL
SELECT 'subscriptions' AS table_name, 'start_date' AS column_name, CAST(count(start_date) AS BIGINT) AS non_null_values,
       CAST(count(*) FILTER (WHERE start_date IS NOT NULL AND (CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(start_date, 'T', ' ') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS invalid_rows FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'end_date' AS column_name, CAST(count(end_date) AS BIGINT) AS non_null_values,
       CAST(count(*) FILTER (WHERE end_date IS NOT NULL AND (CASE WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(end_date, 'T', ' ') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS invalid_rows FROM subscriptions
UNION ALL
SELECT 'invoices' AS table_name, 'issued_at' AS column_name, CAST(count(issued_at) AS BIGINT) AS non_null_values,
       CAST(count(*) FILTER (WHERE issued_at IS NOT NULL AND (CASE WHEN regexp_full_match(issued_at, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(issued_at, 'T', ' ') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS invalid_rows FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'due_at' AS column_name, CAST(count(due_at) AS BIGINT) AS non_null_values,
       CAST(count(*) FILTER (WHERE due_at IS NOT NULL AND (CASE WHEN regexp_full_match(due_at, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(due_at, 'T', ' ') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS invalid_rows FROM invoices
UNION ALL
SELECT 'payments' AS table_name, 'paid_at' AS column_name, CAST(count(paid_at) AS BIGINT) AS non_null_values,
       CAST(count(*) FILTER (WHERE paid_at IS NOT NULL AND (CASE WHEN regexp_full_match(paid_at, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(paid_at, 'T', ' ') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS invalid_rows FROM payments
UNION ALL
SELECT 'opportunities' AS table_name, 'created_at' AS column_name, CAST(count(created_at) AS BIGINT) AS non_null_values,
       CAST(count(*) FILTER (WHERE created_at IS NOT NULL AND (CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(created_at, 'T', ' ') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS invalid_rows FROM opportunities
UNION ALL
SELECT 'opportunities' AS table_name, 'close_date' AS column_name, CAST(count(close_date) AS BIGINT) AS non_null_values,
       CAST(count(*) FILTER (WHERE close_date IS NOT NULL AND (CASE WHEN regexp_full_match(close_date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(close_date, 'T', ' ') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS invalid_rows FROM opportunities
UNION ALL
SELECT 'activities' AS table_name, 'occurred_at' AS column_name, CAST(count(occurred_at) AS BIGINT) AS non_null_values,
       CAST(count(*) FILTER (WHERE occurred_at IS NOT NULL AND (CASE WHEN regexp_full_match(occurred_at, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(occurred_at, 'T', ' ') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS invalid_rows FROM activities
)
