SELECT *, orphan_rows = 0 AS is_valid FROM (
SELECT 'enrollments' AS child_table, 'student_id' AS child_column, 'students' AS parent_table,
       'student_id' AS parent_column, false AS allow_nulls,
       CAST(count(*) AS BIGINT) AS orphan_rows FROM enrollments c WHERE ((c.student_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM students p WHERE p.student_id = c.student_id)) OR c.student_id IS NULL)
UNION ALL
SELECT 'enrollments' AS child_table, 'course_id' AS child_column, 'courses' AS parent_table,
       'course_id' AS parent_column, false AS allow_nulls,
       CAST(count(*) AS BIGINT) AS orphan_rows FROM enrollments c WHERE ((c.course_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM courses p WHERE p.course_id = c.course_id)) OR c.course_id IS NULL)
UNION ALL
SELECT 'grades' AS child_table, 'enrollment_id' AS child_column, 'enrollments' AS parent_table,
       'enrollment_id' AS parent_column, false AS allow_nulls,
       CAST(count(*) AS BIGINT) AS orphan_rows FROM grades c WHERE ((c.enrollment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM enrollments p WHERE p.enrollment_id = c.enrollment_id)) OR c.enrollment_id IS NULL)
UNION ALL
SELECT 'invoices' AS child_table, 'customer_id' AS child_column, 'customers' AS parent_table,
       'customer_id' AS parent_column, false AS allow_nulls,
       CAST(count(*) AS BIGINT) AS orphan_rows FROM invoices c WHERE ((c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)) OR c.customer_id IS NULL)
UNION ALL
SELECT 'subscriptions' AS child_table, 'customer_id' AS child_column, 'customers' AS parent_table,
       'customer_id' AS parent_column, false AS allow_nulls,
       CAST(count(*) AS BIGINT) AS orphan_rows FROM subscriptions c WHERE ((c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)) OR c.customer_id IS NULL)
UNION ALL
SELECT 'invoice_items' AS child_table, 'invoice_id' AS child_column, 'invoices' AS parent_table,
       'invoice_id' AS parent_column, false AS allow_nulls,
       CAST(count(*) AS BIGINT) AS orphan_rows FROM invoice_items c WHERE ((c.invoice_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM invoices p WHERE p.invoice_id = c.invoice_id)) OR c.invoice_id IS NULL)
UNION ALL
SELECT 'payments' AS child_table, 'invoice_id' AS child_column, 'invoices' AS parent_table,
       'invoice_id' AS parent_column, false AS allow_nulls,
       CAST(count(*) AS BIGINT) AS orphan_rows FROM payments c WHERE ((c.invoice_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM invoices p WHERE p.invoice_id = c.invoice_id)) OR c.invoice_id IS NULL)
UNION ALL
SELECT 'invoice_items' AS child_table, 'product_id' AS child_column, 'products' AS parent_table,
       'product_id' AS parent_column, false AS allow_nulls,
       CAST(count(*) AS BIGINT) AS orphan_rows FROM invoice_items c WHERE ((c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)) OR c.product_id IS NULL)
UNION ALL
SELECT 'subscriptions' AS child_table, 'product_id' AS child_column, 'products' AS parent_table,
       'product_id' AS parent_column, false AS allow_nulls,
       CAST(count(*) AS BIGINT) AS orphan_rows FROM subscriptions c WHERE ((c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)) OR c.product_id IS NULL)
UNION ALL
SELECT 'activities' AS child_table, 'opportunity_id' AS child_column, 'opportunities' AS parent_table,
       'opportunity_id' AS parent_column, true AS allow_nulls,
       CAST(count(*) AS BIGINT) AS orphan_rows FROM activities c WHERE (c.opportunity_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM opportunities p WHERE p.opportunity_id = c.opportunity_id))
)
