-- uses: silver_students, silver_customers, student_academic_rollup, student_invoice_rollup, student_subscription_rollup
SELECT student_id, customer_id, student_first_name, student_last_name, student_email, birth_date, student_enrolled_at, student_country, customer_first_name, customer_last_name, customer_email, customer_country, customer_created_at, customer_segment, courses_enrolled, courses_completed, courses_active, courses_failed, courses_dropped, total_credits_enrolled, total_credits_completed, assessment_count, enrollments_with_grades, enrollments_with_invalid_weight_sum, average_normalized_grade, has_academic_activity, invoice_count, paid_invoice_count, pending_invoice_count, overdue_invoice_count, outstanding_invoice_count, overpaid_invoice_count, invoices_without_items, invoices_without_payments, invoice_item_mismatch_count, payment_status_mismatch_count, invoice_currency_count, has_billing_activity, has_outstanding_invoices, has_overdue_invoices, subscription_count, active_subscription_count, paused_subscription_count, cancelled_subscription_count, invalid_end_date_count, subscription_product_category_count, average_subscription_duration_days, has_subscription_history, has_active_subscription
FROM (
  SELECT s.student_id, c.customer_id, s.first_name AS student_first_name, s.last_name AS student_last_name,
         s.email AS student_email, s.birth_date, s.enrolled_at AS student_enrolled_at, s.country AS student_country,
         c.first_name AS customer_first_name, c.last_name AS customer_last_name, c.email AS customer_email,
         c.country AS customer_country, c.created_at AS customer_created_at, c.segment AS customer_segment,
         CAST(coalesce(courses_enrolled, 0) AS BIGINT) AS courses_enrolled, CAST(coalesce(courses_completed, 0) AS BIGINT) AS courses_completed, CAST(coalesce(courses_active, 0) AS BIGINT) AS courses_active, CAST(coalesce(courses_failed, 0) AS BIGINT) AS courses_failed, CAST(coalesce(courses_dropped, 0) AS BIGINT) AS courses_dropped, CAST(coalesce(total_credits_enrolled, 0) AS BIGINT) AS total_credits_enrolled, CAST(coalesce(total_credits_completed, 0) AS BIGINT) AS total_credits_completed, CAST(coalesce(assessment_count, 0) AS BIGINT) AS assessment_count, CAST(coalesce(enrollments_with_grades, 0) AS BIGINT) AS enrollments_with_grades, CAST(coalesce(enrollments_with_invalid_weight_sum, 0) AS BIGINT) AS enrollments_with_invalid_weight_sum, CAST(coalesce(invoice_count, 0) AS BIGINT) AS invoice_count, CAST(coalesce(paid_invoice_count, 0) AS BIGINT) AS paid_invoice_count, CAST(coalesce(pending_invoice_count, 0) AS BIGINT) AS pending_invoice_count, CAST(coalesce(overdue_invoice_count, 0) AS BIGINT) AS overdue_invoice_count, CAST(coalesce(outstanding_invoice_count, 0) AS BIGINT) AS outstanding_invoice_count, CAST(coalesce(overpaid_invoice_count, 0) AS BIGINT) AS overpaid_invoice_count, CAST(coalesce(invoices_without_items, 0) AS BIGINT) AS invoices_without_items, CAST(coalesce(invoices_without_payments, 0) AS BIGINT) AS invoices_without_payments, CAST(coalesce(invoice_item_mismatch_count, 0) AS BIGINT) AS invoice_item_mismatch_count, CAST(coalesce(payment_status_mismatch_count, 0) AS BIGINT) AS payment_status_mismatch_count, CAST(coalesce(invoice_currency_count, 0) AS BIGINT) AS invoice_currency_count, CAST(coalesce(subscription_count, 0) AS BIGINT) AS subscription_count, CAST(coalesce(active_subscription_count, 0) AS BIGINT) AS active_subscription_count, CAST(coalesce(paused_subscription_count, 0) AS BIGINT) AS paused_subscription_count, CAST(coalesce(cancelled_subscription_count, 0) AS BIGINT) AS cancelled_subscription_count, CAST(coalesce(invalid_end_date_count, 0) AS BIGINT) AS invalid_end_date_count, CAST(coalesce(subscription_product_category_count, 0) AS BIGINT) AS subscription_product_category_count, coalesce(courses_enrolled, 0) > 0 AS has_academic_activity, coalesce(invoice_count, 0) > 0 AS has_billing_activity, coalesce(subscription_count, 0) > 0 AS has_subscription_history, coalesce(active_subscription_count, 0) > 0 AS has_active_subscription, coalesce(outstanding_invoice_count, 0) > 0 AS has_outstanding_invoices, coalesce(overdue_invoice_count, 0) > 0 AS has_overdue_invoices,
         (round_even(CAST(ar.average_normalized_grade AS DOUBLE) * 100, 0) / 100 + 0.0) AS average_normalized_grade,
         (round_even(CAST(sr.average_subscription_duration_days AS DOUBLE) * 100, 0) / 100 + 0.0) AS average_subscription_duration_days
  FROM silver_students s
  LEFT JOIN (SELECT * FROM silver_customers WHERE external_ref IS NOT NULL) c ON c.external_ref = s.student_id
  LEFT JOIN (SELECT student_id AS a_id, * EXCLUDE (student_id) FROM student_academic_rollup) ar ON ar.a_id = s.student_id
  LEFT JOIN (SELECT student_id AS i_id, * EXCLUDE (student_id) FROM student_invoice_rollup) ir ON ir.i_id = s.student_id
  LEFT JOIN (SELECT student_id AS s_id, * EXCLUDE (student_id) FROM student_subscription_rollup) sr ON sr.s_id = s.student_id
)
