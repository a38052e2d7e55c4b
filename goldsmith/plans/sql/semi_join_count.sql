SELECT (SELECT CAST(count(*) AS BIGINT) FROM invoices WHERE customer_id IN (SELECT customer_id FROM customers WHERE external_ref IS NOT NULL)) AS student_invoices,
       (SELECT CAST(count(*) AS BIGINT) FROM subscriptions WHERE customer_id IN (SELECT customer_id FROM customers WHERE external_ref IS NOT NULL)) AS student_subscriptions,
       (SELECT CAST(count(*) AS BIGINT) FROM enrollments) AS enrollments
