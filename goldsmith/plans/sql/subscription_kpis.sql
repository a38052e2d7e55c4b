-- uses: subscription_portfolio
SELECT CAST(count(*) AS BIGINT) AS subscriptions, CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS active_subscriptions, coalesce(CAST(count(*) FILTER (WHERE is_active) AS DOUBLE) / nullif(count(*), 0), 0.0) AS active_rate,
       CAST(count(*) FILTER (WHERE is_student_customer) AS BIGINT) AS student_subscriptions, CAST(count(*) FILTER (WHERE invalid_end_date_flag) AS BIGINT) AS invalid_end_dates,
       avg(duration_days) AS average_duration_days
FROM subscription_portfolio
