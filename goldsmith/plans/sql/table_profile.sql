SELECT * FROM (
SELECT 'students' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(7 AS BIGINT) AS columns,
       CAST((count(*) - count(student_id)) + (count(*) - count(first_name)) + (count(*) - count(last_name)) + (count(*) - count(email)) + (count(*) - count(birth_date)) + (count(*) - count(enrolled_at)) + (count(*) - count(country)) AS BIGINT) AS null_cells,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM students)) AS BIGINT) AS duplicate_rows,
       CAST(1 AS BIGINT) AS numeric_columns, CAST(6 AS BIGINT) AS text_columns FROM students
UNION ALL
SELECT 'courses' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(6 AS BIGINT) AS columns,
       CAST((count(*) - count(course_id)) + (count(*) - count(code)) + (count(*) - count(name)) + (count(*) - count(credits)) + (count(*) - count(department)) + (count(*) - count(professor_id)) AS BIGINT) AS null_cells,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM courses)) AS BIGINT) AS duplicate_rows,
       CAST(3 AS BIGINT) AS numeric_columns, CAST(3 AS BIGINT) AS text_columns FROM courses
UNION ALL
SELECT 'enrollments' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(6 AS BIGINT) AS columns,
       CAST((count(*) - count(enrollment_id)) + (count(*) - count(student_id)) + (count(*) - count(course_id)) + (count(*) - count(semester_id)) + (count(*) - count(enrolled_at)) + (count(*) - count(status)) AS BIGINT) AS null_cells,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM enrollments)) AS BIGINT) AS duplicate_rows,
       CAST(4 AS BIGINT) AS numeric_columns, CAST(2 AS BIGINT) AS text_columns FROM enrollments
UNION ALL
SELECT 'grades' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(5 AS BIGINT) AS columns,
       CAST((count(*) - count(grade_id)) + (count(*) - count(enrollment_id)) + (count(*) - count(score)) + (count(*) - count(weight)) + (count(*) - count(graded_at)) AS BIGINT) AS null_cells,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM grades)) AS BIGINT) AS duplicate_rows,
       CAST(4 AS BIGINT) AS numeric_columns, CAST(1 AS BIGINT) AS text_columns FROM grades
UNION ALL
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(8 AS BIGINT) AS columns,
       CAST((count(*) - count(customer_id)) + (count(*) - count(external_ref)) + (count(*) - count(first_name)) + (count(*) - count(last_name)) + (count(*) - count(email)) + (count(*) - count(country)) + (count(*) - count(created_at)) + (count(*) - count(segment)) AS BIGINT) AS null_cells,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS BIGINT) AS duplicate_rows,
       CAST(2 AS BIGINT) AS numeric_columns, CAST(6 AS BIGINT) AS text_columns FROM customers
UNION ALL
SELECT 'products' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(6 AS BIGINT) AS columns,
       CAST((count(*) - count(product_id)) + (count(*) - count(sku)) + (count(*) - count(name)) + (count(*) - count(category)) + (count(*) - count(monthly_price)) + (count(*) - count(active)) AS BIGINT) AS null_cells,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS BIGINT) AS duplicate_rows,
       CAST(2 AS BIGINT) AS numeric_columns, CAST(3 AS BIGINT) AS text_columns FROM products
UNION ALL
SELECT 'subscriptions' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(6 AS BIGINT) AS columns,
       CAST((count(*) - count(subscription_id)) + (count(*) - count(customer_id)) + (count(*) - count(product_id)) + (count(*) - count(status)) + (count(*) - count(start_date)) + (count(*) - count(end_date)) AS BIGINT) AS null_cells,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM subscriptions)) AS BIGINT) AS duplicate_rows,
       CAST(3 AS BIGINT) AS numeric_columns, CAST(3 AS BIGINT) AS text_columns FROM subscriptions
UNION ALL
SELECT 'invoices' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(7 AS BIGINT) AS columns,
       CAST((count(*) - count(invoice_id)) + (count(*) - count(customer_id)) + (count(*) - count(issued_at)) + (count(*) - count(due_at)) + (count(*) - count(status)) + (count(*) - count(currency)) + (count(*) - count(total)) AS BIGINT) AS null_cells,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoices)) AS BIGINT) AS duplicate_rows,
       CAST(3 AS BIGINT) AS numeric_columns, CAST(4 AS BIGINT) AS text_columns FROM invoices
UNION ALL
SELECT 'invoice_items' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(6 AS BIGINT) AS columns,
       CAST((count(*) - count(invoice_item_id)) + (count(*) - count(invoice_id)) + (count(*) - count(product_id)) + (count(*) - count(quantity)) + (count(*) - count(unit_price)) + (count(*) - count(line_total)) AS BIGINT) AS null_cells,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_items)) AS BIGINT) AS duplicate_rows,
       CAST(6 AS BIGINT) AS numeric_columns, CAST(0 AS BIGINT) AS text_columns FROM invoice_items
UNION ALL
SELECT 'payments' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(4 AS BIGINT) AS columns,
       CAST((count(*) - count(payment_id)) + (count(*) - count(invoice_id)) + (count(*) - count(amount)) + (count(*) - count(paid_at)) AS BIGINT) AS null_cells,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS BIGINT) AS duplicate_rows,
       CAST(3 AS BIGINT) AS numeric_columns, CAST(1 AS BIGINT) AS text_columns FROM payments
UNION ALL
SELECT 'opportunities' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(7 AS BIGINT) AS columns,
       CAST((count(*) - count(opportunity_id)) + (count(*) - count(account_id)) + (count(*) - count(name)) + (count(*) - count(stage)) + (count(*) - count(amount)) + (count(*) - count(created_at)) + (count(*) - count(close_date)) AS BIGINT) AS null_cells,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM opportunities)) AS BIGINT) AS duplicate_rows,
       CAST(3 AS BIGINT) AS numeric_columns, CAST(4 AS BIGINT) AS text_columns FROM opportunities
UNION ALL
SELECT 'activities' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(5 AS BIGINT) AS columns,
       CAST((count(*) - count(activity_id)) + (count(*) - count(contact_id)) + (count(*) - count(opportunity_id)) + (count(*) - count(type)) + (count(*) - count(occurred_at)) AS BIGINT) AS null_cells,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activities)) AS BIGINT) AS duplicate_rows,
       CAST(3 AS BIGINT) AS numeric_columns, CAST(2 AS BIGINT) AS text_columns FROM activities
) WHERE null_cells > 0 OR duplicate_rows > 0
