-- uses: student_360
SELECT CAST(count(*) FILTER (WHERE has_academic_activity) AS BIGINT) AS students_with_academic_activity, CAST(count(*) FILTER (WHERE has_billing_activity) AS BIGINT) AS students_with_billing_activity,
       CAST(count(*) FILTER (WHERE has_subscription_history) AS BIGINT) AS students_with_subscription_history,
       CAST(count(*) FILTER (WHERE has_active_subscription) AS BIGINT) AS students_with_active_subscription,
       CAST(count(*) FILTER (WHERE has_outstanding_invoices) AS BIGINT) AS students_with_outstanding_invoices,
       CAST(count(*) FILTER (WHERE has_overdue_invoices) AS BIGINT) AS students_with_overdue_invoices,
       coalesce(CAST(count(*) FILTER (WHERE has_active_subscription) AS DOUBLE) / nullif(count(*), 0), 0.0) AS student_active_subscription_rate,
       avg(average_normalized_grade) AS average_student_grade, coalesce(avg(courses_completed), 0.0) AS average_completed_courses
FROM student_360
