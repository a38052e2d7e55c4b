-- uses: student_360
SELECT CAST(count(*) AS BIGINT) AS students, CAST(count(*) FILTER (WHERE has_academic_activity) AS BIGINT) AS with_academic_activity,
       CAST(count(*) FILTER (WHERE has_billing_activity) AS BIGINT) AS with_billing_activity, CAST(count(*) FILTER (WHERE has_subscription_history) AS BIGINT) AS with_subscription_history,
       CAST(count(*) FILTER (WHERE has_active_subscription) AS BIGINT) AS with_active_subscription,
       CAST(count(*) FILTER (WHERE has_outstanding_invoices) AS BIGINT) AS with_outstanding_invoices, CAST(count(*) FILTER (WHERE has_overdue_invoices) AS BIGINT) AS with_overdue_invoices
FROM student_360
