SELECT 'students' AS table_name, 'student_id' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(7 AS BIGINT) AS column_count, CAST(count(*) - count(student_id) AS BIGINT) AS null_count,
       CAST(count(DISTINCT student_id) AS BIGINT) AS distinct_count FROM students
UNION ALL
SELECT 'students' AS table_name, 'first_name' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(7 AS BIGINT) AS column_count, CAST(count(*) - count(first_name) AS BIGINT) AS null_count,
       CAST(count(DISTINCT first_name) AS BIGINT) AS distinct_count FROM students
UNION ALL
SELECT 'students' AS table_name, 'last_name' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(7 AS BIGINT) AS column_count, CAST(count(*) - count(last_name) AS BIGINT) AS null_count,
       CAST(count(DISTINCT last_name) AS BIGINT) AS distinct_count FROM students
UNION ALL
SELECT 'students' AS table_name, 'email' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(7 AS BIGINT) AS column_count, CAST(count(*) - count(email) AS BIGINT) AS null_count,
       CAST(count(DISTINCT email) AS BIGINT) AS distinct_count FROM students
UNION ALL
SELECT 'students' AS table_name, 'birth_date' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(7 AS BIGINT) AS column_count, CAST(count(*) - count(birth_date) AS BIGINT) AS null_count,
       CAST(count(DISTINCT birth_date) AS BIGINT) AS distinct_count FROM students
UNION ALL
SELECT 'students' AS table_name, 'enrolled_at' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(7 AS BIGINT) AS column_count, CAST(count(*) - count(enrolled_at) AS BIGINT) AS null_count,
       CAST(count(DISTINCT enrolled_at) AS BIGINT) AS distinct_count FROM students
UNION ALL
SELECT 'students' AS table_name, 'country' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(7 AS BIGINT) AS column_count, CAST(count(*) - count(country) AS BIGINT) AS null_count,
       CAST(count(DISTINCT country) AS BIGINT) AS distinct_count FROM students
UNION ALL
SELECT 'courses' AS table_name, 'course_id' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS BIGINT) AS column_count, CAST(count(*) - count(course_id) AS BIGINT) AS null_count,
       CAST(count(DISTINCT course_id) AS BIGINT) AS distinct_count FROM courses
UNION ALL
SELECT 'courses' AS table_name, 'code' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS BIGINT) AS column_count, CAST(count(*) - count(code) AS BIGINT) AS null_count,
       CAST(count(DISTINCT code) AS BIGINT) AS distinct_count FROM courses
UNION ALL
SELECT 'courses' AS table_name, 'name' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS BIGINT) AS column_count, CAST(count(*) - count(name) AS BIGINT) AS null_count,
       CAST(count(DISTINCT name) AS BIGINT) AS distinct_count FROM courses
UNION ALL
SELECT 'courses' AS table_name, 'credits' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS BIGINT) AS column_count, CAST(count(*) - count(credits) AS BIGINT) AS null_count,
       CAST(count(DISTINCT credits) AS BIGINT) AS distinct_count FROM courses
UNION ALL
SELECT 'courses' AS table_name, 'department' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS BIGINT) AS column_count, CAST(count(*) - count(department) AS BIGINT) AS null_count,
       CAST(count(DISTINCT department) AS BIGINT) AS distinct_count FROM courses
UNION ALL
SELECT 'courses' AS table_name, 'professor_id' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS BIGINT) AS column_count, CAST(count(*) - count(professor_id) AS BIGINT) AS null_count,
       CAST(count(DISTINCT professor_id) AS BIGINT) AS distinct_count FROM courses
UNION ALL
SELECT 'enrollments' AS table_name, 'enrollment_id' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS BIGINT) AS column_count, CAST(count(*) - count(enrollment_id) AS BIGINT) AS null_count,
       CAST(count(DISTINCT enrollment_id) AS BIGINT) AS distinct_count FROM enrollments
UNION ALL
SELECT 'enrollments' AS table_name, 'student_id' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS BIGINT) AS column_count, CAST(count(*) - count(student_id) AS BIGINT) AS null_count,
       CAST(count(DISTINCT student_id) AS BIGINT) AS distinct_count FROM enrollments
UNION ALL
SELECT 'enrollments' AS table_name, 'course_id' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS BIGINT) AS column_count, CAST(count(*) - count(course_id) AS BIGINT) AS null_count,
       CAST(count(DISTINCT course_id) AS BIGINT) AS distinct_count FROM enrollments
UNION ALL
SELECT 'enrollments' AS table_name, 'semester_id' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS BIGINT) AS column_count, CAST(count(*) - count(semester_id) AS BIGINT) AS null_count,
       CAST(count(DISTINCT semester_id) AS BIGINT) AS distinct_count FROM enrollments
UNION ALL
SELECT 'enrollments' AS table_name, 'enrolled_at' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS BIGINT) AS column_count, CAST(count(*) - count(enrolled_at) AS BIGINT) AS null_count,
       CAST(count(DISTINCT enrolled_at) AS BIGINT) AS distinct_count FROM enrollments
UNION ALL
SELECT 'enrollments' AS table_name, 'status' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS BIGINT) AS column_count, CAST(count(*) - count(status) AS BIGINT) AS null_count,
       CAST(count(DISTINCT status) AS BIGINT) AS distinct_count FROM enrollments
UNION ALL
SELECT 'grades' AS table_name, 'grade_id' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(5 AS BIGINT) AS column_count, CAST(count(*) - count(grade_id) AS BIGINT) AS null_count,
       CAST(count(DISTINCT grade_id) AS BIGINT) AS distinct_count FROM grades
UNION ALL
SELECT 'grades' AS table_name, 'enrollment_id' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(5 AS BIGINT) AS column_count, CAST(count(*) - count(enrollment_id) AS BIGINT) AS null_count,
       CAST(count(DISTINCT enrollment_id) AS BIGINT) AS distinct_count FROM grades
UNION ALL
SELECT 'grades' AS table_name, 'score' AS column_name, 'double' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(5 AS BIGINT) AS column_count, CAST(count(*) - count(score) AS BIGINT) AS null_count,
       CAST(count(DISTINCT score) AS BIGINT) AS distinct_count FROM grades
UNION ALL
SELECT 'grades' AS table_name, 'weight' AS column_name, 'double' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(5 AS BIGINT) AS column_count, CAST(count(*) - count(weight) AS BIGINT) AS null_count,
       CAST(count(DISTINCT weight) AS BIGINT) AS distinct_count FROM grades
UNION ALL
SELECT 'grades' AS table_name, 'graded_at' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(5 AS BIGINT) AS column_count, CAST(count(*) - count(graded_at) AS BIGINT) AS null_count,
       CAST(count(DISTINCT graded_at) AS BIGINT) AS distinct_count FROM grades
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(8 AS BIGINT) AS column_count, CAST(count(*) - count(customer_id) AS BIGINT) AS null_count,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'external_ref' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(8 AS BIGINT) AS column_count, CAST(count(*) - count(external_ref) AS BIGINT) AS null_count,
       CAST(count(DISTINCT external_ref) AS BIGINT) AS distinct_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'first_name' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(8 AS BIGINT) AS column_count, CAST(count(*) - count(first_name) AS BIGINT) AS null_count,
       CAST(count(DISTINCT first_name) AS BIGINT) AS distinct_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'last_name' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(8 AS BIGINT) AS column_count, CAST(count(*) - count(last_name) AS BIGINT) AS null_count,
       CAST(count(DISTINCT last_name) AS BIGINT) AS distinct_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'email' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(8 AS BIGINT) AS column_count, CAST(count(*) - count(email) AS BIGINT) AS null_count,
       CAST(count(DISTINCT email) AS BIGINT) AS distinct_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'country' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(8 AS BIGINT) AS column_count, CAST(count(*) - count(country) AS BIGINT) AS null_count,
       CAST(count(DISTINCT country) AS BIGINT) AS distinct_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'created_at' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(8 AS BIGINT) AS column_count, CAST(count(*) - count(created_at) AS BIGINT) AS null_count,
       CAST(count(DISTINCT created_at) AS BIGINT) AS distinct_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'segment' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(8 AS BIGINT) AS column_count, CAST(count(*) - count(segment) AS BIGINT) AS null_count,
       CAST(count(DISTINCT segment) AS BIGINT) AS distinct_count FROM customers
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS BIGINT) AS column_count, CAST(count(*) - count(product_id) AS BIGINT) AS null_count,
       CAST(count(DISTINCT product_id) AS BIGINT) AS distinct_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'sku' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS BIGINT) AS column_count, CAST(count(*) - count(sku) AS BIGINT) AS null_count,
       CAST(count(DISTINCT sku) AS BIGINT) AS distinct_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'name' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS BIGINT) AS column_count, CAST(count(*) - count(name) AS BIGINT) AS null_count,
       CAST(count(DISTINCT name) AS BIGINT) AS distinct_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'category' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS BIGINT) AS column_count, CAST(count(*) - count(category) AS BIGINT) AS null_count,
       CAST(count(DISTINCT category) AS BIGINT) AS distinct_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'monthly_price' AS column_name, 'double' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS BIGINT) AS column_count, CAST(count(*) - count(monthly_price) AS BIGINT) AS null_count,
       CAST(count(DISTINCT monthly_price) AS BIGINT) AS distinct_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'active' AS column_name, 'boolean' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS BIGINT) AS column_count, CAST(count(*) - count(active) AS BIGINT) AS null_count,
       CAST(count(DISTINCT active) AS BIGINT) AS distinct_count FROM products
UNION ALL
SELECT 'subscriptions' AS table_name, 'subscription_id' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS BIGINT) AS column_count, CAST(count(*) - count(subscription_id) AS BIGINT) AS null_count,
       CAST(count(DISTINCT subscription_id) AS BIGINT) AS distinct_count FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'customer_id' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS BIGINT) AS column_count, CAST(count(*) - count(customer_id) AS BIGINT) AS null_count,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_count FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'product_id' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS BIGINT) AS column_count, CAST(count(*) - count(product_id) AS BIGINT) AS null_count,
       CAST(count(DISTINCT product_id) AS BIGINT) AS distinct_count FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'status' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS BIGINT) AS column_count, CAST(count(*) - count(status) AS BIGINT) AS null_count,
       CAST(count(DISTINCT status) AS BIGINT) AS distinct_count FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'start_date' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS BIGINT) AS column_count, CAST(count(*) - count(start_date) AS BIGINT) AS null_count,
       CAST(count(DISTINCT start_date) AS BIGINT) AS distinct_count FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'end_date' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS BIGINT) AS column_count, CAST(count(*) - count(end_date) AS BIGINT) AS null_count,
       CAST(count(DISTINCT end_date) AS BIGINT) AS distinct_count FROM subscriptions
UNION ALL
SELECT 'invoices' AS table_name, 'invoice_id' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(7 AS BIGINT) AS column_count, CAST(count(*) - count(invoice_id) AS BIGINT) AS null_count,
       CAST(count(DISTINCT invoice_id) AS BIGINT) AS distinct_count FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'customer_id' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(7 AS BIGINT) AS column_count, CAST(count(*) - count(customer_id) AS BIGINT) AS null_count,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_count FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'issued_at' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(7 AS BIGINT) AS column_count, CAST(count(*) - count(issued_at) AS BIGINT) AS null_count,
       CAST(count(DISTINCT issued_at) AS BIGINT) AS distinct_count FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'due_at' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(7 AS BIGINT) AS column_count, CAST(count(*) - count(due_at) AS BIGINT) AS null_count,
       CAST(count(DISTINCT due_at) AS BIGINT) AS distinct_count FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'status' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(7 AS BIGINT) AS column_count, CAST(count(*) - count(status) AS BIGINT) AS null_count,
       CAST(count(DISTINCT status) AS BIGINT) AS distinct_count FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'currency' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(7 AS BIGINT) AS column_count, CAST(count(*) - count(currency) AS BIGINT) AS null_count,
       CAST(count(DISTINCT currency) AS BIGINT) AS distinct_count FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'total' AS column_name, 'double' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(7 AS BIGINT) AS column_count, CAST(count(*) - count(total) AS BIGINT) AS null_count,
       CAST(count(DISTINCT total) AS BIGINT) AS distinct_count FROM invoices
UNION ALL
SELECT 'invoice_items' AS table_name, 'invoice_item_id' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS BIGINT) AS column_count, CAST(count(*) - count(invoice_item_id) AS BIGINT) AS null_count,
       CAST(count(DISTINCT invoice_item_id) AS BIGINT) AS distinct_count FROM invoice_items
UNION ALL
SELECT 'invoice_items' AS table_name, 'invoice_id' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS BIGINT) AS column_count, CAST(count(*) - count(invoice_id) AS BIGINT) AS null_count,
       CAST(count(DISTINCT invoice_id) AS BIGINT) AS distinct_count FROM invoice_items
UNION ALL
SELECT 'invoice_items' AS table_name, 'product_id' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS BIGINT) AS column_count, CAST(count(*) - count(product_id) AS BIGINT) AS null_count,
       CAST(count(DISTINCT product_id) AS BIGINT) AS distinct_count FROM invoice_items
UNION ALL
SELECT 'invoice_items' AS table_name, 'quantity' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS BIGINT) AS column_count, CAST(count(*) - count(quantity) AS BIGINT) AS null_count,
       CAST(count(DISTINCT quantity) AS BIGINT) AS distinct_count FROM invoice_items
UNION ALL
SELECT 'invoice_items' AS table_name, 'unit_price' AS column_name, 'double' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS BIGINT) AS column_count, CAST(count(*) - count(unit_price) AS BIGINT) AS null_count,
       CAST(count(DISTINCT unit_price) AS BIGINT) AS distinct_count FROM invoice_items
UNION ALL
SELECT 'invoice_items' AS table_name, 'line_total' AS column_name, 'double' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS BIGINT) AS column_count, CAST(count(*) - count(line_total) AS BIGINT) AS null_count,
       CAST(count(DISTINCT line_total) AS BIGINT) AS distinct_count FROM invoice_items
UNION ALL
SELECT 'payments' AS table_name, 'payment_id' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(4 AS BIGINT) AS column_count, CAST(count(*) - count(payment_id) AS BIGINT) AS null_count,
       CAST(count(DISTINCT payment_id) AS BIGINT) AS distinct_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'invoice_id' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(4 AS BIGINT) AS column_count, CAST(count(*) - count(invoice_id) AS BIGINT) AS null_count,
       CAST(count(DISTINCT invoice_id) AS BIGINT) AS distinct_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'amount' AS column_name, 'double' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(4 AS BIGINT) AS column_count, CAST(count(*) - count(amount) AS BIGINT) AS null_count,
       CAST(count(DISTINCT amount) AS BIGINT) AS distinct_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'paid_at' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(4 AS BIGINT) AS column_count, CAST(count(*) - count(paid_at) AS BIGINT) AS null_count,
       CAST(count(DISTINCT paid_at) AS BIGINT) AS distinct_count FROM payments
UNION ALL
SELECT 'opportunities' AS table_name, 'opportunity_id' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(7 AS BIGINT) AS column_count, CAST(count(*) - count(opportunity_id) AS BIGINT) AS null_count,
       CAST(count(DISTINCT opportunity_id) AS BIGINT) AS distinct_count FROM opportunities
UNION ALL
SELECT 'opportunities' AS table_name, 'account_id' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(7 AS BIGINT) AS column_count, CAST(count(*) - count(account_id) AS BIGINT) AS null_count,
       CAST(count(DISTINCT account_id) AS BIGINT) AS distinct_count FROM opportunities
UNION ALL
SELECT 'opportunities' AS table_name, 'name' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(7 AS BIGINT) AS column_count, CAST(count(*) - count(name) AS BIGINT) AS null_count,
       CAST(count(DISTINCT name) AS BIGINT) AS distinct_count FROM opportunities
UNION ALL
SELECT 'opportunities' AS table_name, 'stage' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(7 AS BIGINT) AS column_count, CAST(count(*) - count(stage) AS BIGINT) AS null_count,
       CAST(count(DISTINCT stage) AS BIGINT) AS distinct_count FROM opportunities
UNION ALL
SELECT 'opportunities' AS table_name, 'amount' AS column_name, 'double' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(7 AS BIGINT) AS column_count, CAST(count(*) - count(amount) AS BIGINT) AS null_count,
       CAST(count(DISTINCT amount) AS BIGINT) AS distinct_count FROM opportunities
UNION ALL
SELECT 'opportunities' AS table_name, 'created_at' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(7 AS BIGINT) AS column_count, CAST(count(*) - count(created_at) AS BIGINT) AS null_count,
       CAST(count(DISTINCT created_at) AS BIGINT) AS distinct_count FROM opportunities
UNION ALL
SELECT 'opportunities' AS table_name, 'close_date' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(7 AS BIGINT) AS column_count, CAST(count(*) - count(close_date) AS BIGINT) AS null_count,
       CAST(count(DISTINCT close_date) AS BIGINT) AS distinct_count FROM opportunities
UNION ALL
SELECT 'activities' AS table_name, 'activity_id' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(5 AS BIGINT) AS column_count, CAST(count(*) - count(activity_id) AS BIGINT) AS null_count,
       CAST(count(DISTINCT activity_id) AS BIGINT) AS distinct_count FROM activities
UNION ALL
SELECT 'activities' AS table_name, 'contact_id' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(5 AS BIGINT) AS column_count, CAST(count(*) - count(contact_id) AS BIGINT) AS null_count,
       CAST(count(DISTINCT contact_id) AS BIGINT) AS distinct_count FROM activities
UNION ALL
SELECT 'activities' AS table_name, 'opportunity_id' AS column_name, 'bigint' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(5 AS BIGINT) AS column_count, CAST(count(*) - count(opportunity_id) AS BIGINT) AS null_count,
       CAST(count(DISTINCT opportunity_id) AS BIGINT) AS distinct_count FROM activities
UNION ALL
SELECT 'activities' AS table_name, 'type' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(5 AS BIGINT) AS column_count, CAST(count(*) - count(type) AS BIGINT) AS null_count,
       CAST(count(DISTINCT type) AS BIGINT) AS distinct_count FROM activities
UNION ALL
SELECT 'activities' AS table_name, 'occurred_at' AS column_name, 'string' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(5 AS BIGINT) AS column_count, CAST(count(*) - count(occurred_at) AS BIGINT) AS null_count,
       CAST(count(DISTINCT occurred_at) AS BIGINT) AS distinct_count FROM activities
