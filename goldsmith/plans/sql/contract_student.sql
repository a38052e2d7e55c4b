-- uses: student_360, semi_join_count
SELECT actual_rows, expected_rows, null_student_ids, duplicated_student_ids, missing_customers, duplicated_customer_ids, negative_metric_rows, invalid_enrollment_status_totals, invalid_average_grades, invalid_academic_flags, invalid_billing_flags, invalid_subscription_history_flags, invalid_active_subscription_flags, invalid_outstanding_invoice_flags, invalid_overdue_invoice_flags, academic_enrollment_total, expected_enrollments, student_invoice_total, expected_student_invoices, student_subscription_total, expected_student_subscriptions, students_without_academic_activity, students_without_billing_activity, students_without_subscription_history, students_with_active_subscription, students_with_outstanding_invoices, students_with_overdue_invoices, actual_rows = expected_rows AND null_student_ids = 0 AND duplicated_student_ids = 0 AND missing_customers = 0 AND negative_metric_rows = 0 AND invalid_enrollment_status_totals = 0 AND invalid_average_grades = 0 AND invalid_academic_flags = 0 AND invalid_billing_flags = 0 AND invalid_subscription_history_flags = 0 AND invalid_active_subscription_flags = 0 AND invalid_outstanding_invoice_flags = 0 AND invalid_overdue_invoice_flags = 0 AND duplicated_customer_ids = 0 AND academic_enrollment_total = expected_enrollments AND student_invoice_total = expected_student_invoices AND student_subscription_total = expected_student_subscriptions AS is_valid FROM (SELECT CAST(count(*) AS BIGINT) AS actual_rows, (SELECT CAST(count(*) AS BIGINT) FROM students) AS expected_rows, CAST(count(*) FILTER (WHERE student_id IS NULL) AS BIGINT) AS null_student_ids, CAST(count(*) - count(DISTINCT student_id) - CASE WHEN count(*) > count(student_id) THEN 1 ELSE 0 END AS BIGINT) AS duplicated_student_ids, CAST(count(*) FILTER (WHERE coalesce(customer_id IS NULL, false)) AS BIGINT) AS missing_customers, CAST(count(*) FILTER (WHERE coalesce(coalesce(courses_enrolled < 0, false) OR coalesce(courses_completed < 0, false) OR coalesce(courses_active < 0, false) OR coalesce(courses_failed < 0, false) OR coalesce(courses_dropped < 0, false) OR coalesce(total_credits_enrolled < 0, false) OR coalesce(total_credits_completed < 0, false) OR coalesce(assessment_count < 0, false) OR coalesce(enrollments_with_grades < 0, false) OR coalesce(enrollments_with_invalid_weight_sum < 0, false) OR coalesce(invoice_count < 0, false) OR coalesce(paid_invoice_count < 0, false) OR coalesce(pending_invoice_count < 0, false) OR coalesce(overdue_invoice_count < 0, false) OR coalesce(outstanding_invoice_count < 0, false) OR coalesce(overpaid_invoice_count < 0, false) OR coalesce(invoices_without_items < 0, false) OR coalesce(invoices_without_payments < 0, false) OR coalesce(invoice_item_mismatch_count < 0, false) OR coalesce(payment_status_mismatch_count < 0, false) OR coalesce(invoice_currency_count < 0, false) OR coalesce(subscription_count < 0, false) OR coalesce(active_subscription_count < 0, false) OR coalesce(paused_subscription_count < 0, false) OR coalesce(cancelled_subscription_count < 0, false) OR coalesce(invalid_end_date_count < 0, false) OR coalesce(subscription_product_category_count < 0, false), false)) AS BIGINT) AS negative_metric_rows, CAST(count(*) FILTER (WHERE coalesce((courses_completed + courses_active + courses_failed + courses_dropped) IS DISTINCT FROM courses_enrolled, false)) AS BIGINT) AS invalid_enrollment_status_totals, CAST(count(*) FILTER (WHERE coalesce(average_normalized_grade < 0 OR average_normalized_grade > 100, false)) AS BIGINT) AS invalid_average_grades, CAST(count(*) FILTER (WHERE coalesce(has_academic_activity IS DISTINCT FROM (courses_enrolled > 0), false)) AS BIGINT) AS invalid_academic_flags, CAST(count(*) FILTER (WHERE coalesce(has_billing_activity IS DISTINCT FROM (invoice_count > 0), false)) AS BIGINT) AS invalid_billing_flags, CAST(count(*) FILTER (WHERE coalesce(has_subscription_history IS DISTINCT FROM (subscription_count > 0), false)) AS BIGINT) AS invalid_subscription_history_flags, CAST(count(*) FILTER (WHERE coalesce(has_active_subscription IS DISTINCT FROM (active_subscription_count > 0), false)) AS BIGINT) AS invalid_active_subscription_flags, CAST(count(*) FILTER (WHERE coalesce(has_outstanding_invoices IS DISTINCT FROM (outstanding_invoice_count > 0), false)) AS BIGINT) AS invalid_outstanding_invoice_flags, CAST(count(*) FILTER (WHERE coalesce(has_overdue_invoices IS DISTINCT FROM (overdue_invoice_count > 0), false)) AS BIGINT) AS invalid_overdue_invoice_flags, CAST(count(customer_id) - count(DISTINCT customer_id) AS BIGINT) AS duplicated_customer_ids, CAST(coalesce(sum(courses_enrolled), 0) AS BIGINT) AS academic_enrollment_total, (SELECT enrollments FROM semi_join_count) AS expected_enrollments, CAST(coalesce(sum(invoice_count), 0) AS BIGINT) AS student_invoice_total, (SELECT student_invoices FROM semi_join_count) AS expected_student_invoices, CAST(coalesce(sum(subscription_count), 0) AS BIGINT) AS student_subscription_total, (SELECT student_subscriptions FROM semi_join_count) AS expected_student_subscriptions, CAST(count(*) FILTER (WHERE NOT has_academic_activity) AS BIGINT) AS students_without_academic_activity, CAST(count(*) FILTER (WHERE NOT has_billing_activity) AS BIGINT) AS students_without_billing_activity, CAST(count(*) FILTER (WHERE NOT has_subscription_history) AS BIGINT) AS students_without_subscription_history, CAST(count(*) FILTER (WHERE has_active_subscription) AS BIGINT) AS students_with_active_subscription, CAST(count(*) FILTER (WHERE has_outstanding_invoices) AS BIGINT) AS students_with_outstanding_invoices, CAST(count(*) FILTER (WHERE has_overdue_invoices) AS BIGINT) AS students_with_overdue_invoices FROM student_360)
