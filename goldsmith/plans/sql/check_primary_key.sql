SELECT *, null_rows = 0 AND duplicated_rows = 0 AS is_valid FROM (
SELECT 'students' AS table_name, 'student_id' AS key_column, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE student_id IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) - count(DISTINCT student_id) - CASE WHEN count(*) > count(student_id) THEN 1 ELSE 0 END AS BIGINT) AS duplicated_rows
FROM students
UNION ALL
SELECT 'courses' AS table_name, 'course_id' AS key_column, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE course_id IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) - count(DISTINCT course_id) - CASE WHEN count(*) > count(course_id) THEN 1 ELSE 0 END AS BIGINT) AS duplicated_rows
FROM courses
UNION ALL
SELECT 'enrollments' AS table_name, 'enrollment_id' AS key_column, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE enrollment_id IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) - count(DISTINCT enrollment_id) - CASE WHEN count(*) > count(enrollment_id) THEN 1 ELSE 0 END AS BIGINT) AS duplicated_rows
FROM enrollments
UNION ALL
SELECT 'grades' AS table_name, 'grade_id' AS key_column, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE grade_id IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) - count(DISTINCT grade_id) - CASE WHEN count(*) > count(grade_id) THEN 1 ELSE 0 END AS BIGINT) AS duplicated_rows
FROM grades
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS key_column, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) - count(DISTINCT customer_id) - CASE WHEN count(*) > count(customer_id) THEN 1 ELSE 0 END AS BIGINT) AS duplicated_rows
FROM customers
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS key_column, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) - count(DISTINCT product_id) - CASE WHEN count(*) > count(product_id) THEN 1 ELSE 0 END AS BIGINT) AS duplicated_rows
FROM products
UNION ALL
SELECT 'subscriptions' AS table_name, 'subscription_id' AS key_column, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE subscription_id IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) - count(DISTINCT subscription_id) - CASE WHEN count(*) > count(subscription_id) THEN 1 ELSE 0 END AS BIGINT) AS duplicated_rows
FROM subscriptions
UNION ALL
SELECT 'invoices' AS table_name, 'invoice_id' AS key_column, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE invoice_id IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) - count(DISTINCT invoice_id) - CASE WHEN count(*) > count(invoice_id) THEN 1 ELSE 0 END AS BIGINT) AS duplicated_rows
FROM invoices
UNION ALL
SELECT 'invoice_items' AS table_name, 'invoice_item_id' AS key_column, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE invoice_item_id IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) - count(DISTINCT invoice_item_id) - CASE WHEN count(*) > count(invoice_item_id) THEN 1 ELSE 0 END AS BIGINT) AS duplicated_rows
FROM invoice_items
UNION ALL
SELECT 'payments' AS table_name, 'payment_id' AS key_column, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE payment_id IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) - count(DISTINCT payment_id) - CASE WHEN count(*) > count(payment_id) THEN 1 ELSE 0 END AS BIGINT) AS duplicated_rows
FROM payments
UNION ALL
SELECT 'opportunities' AS table_name, 'opportunity_id' AS key_column, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE opportunity_id IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) - count(DISTINCT opportunity_id) - CASE WHEN count(*) > count(opportunity_id) THEN 1 ELSE 0 END AS BIGINT) AS duplicated_rows
FROM opportunities
UNION ALL
SELECT 'activities' AS table_name, 'activity_id' AS key_column, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE activity_id IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) - count(DISTINCT activity_id) - CASE WHEN count(*) > count(activity_id) THEN 1 ELSE 0 END AS BIGINT) AS duplicated_rows
FROM activities
)
