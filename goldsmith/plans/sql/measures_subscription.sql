-- uses: subscription_portfolio
SELECT CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS active_subscriptions, CAST(count(*) FILTER (WHERE subscription_status = 'paused') AS BIGINT) AS paused_subscriptions,
       CAST(count(*) FILTER (WHERE subscription_status = 'cancelled') AS BIGINT) AS cancelled_subscriptions, coalesce(CAST(count(*) FILTER (WHERE is_active) AS DOUBLE) / nullif(count(*), 0), 0.0) AS active_subscription_rate,
       CAST(count(*) FILTER (WHERE is_student_customer) AS BIGINT) AS student_subscriptions, CAST(count(*) FILTER (WHERE invalid_end_date_flag) AS BIGINT) AS invalid_subscription_dates,
       avg(duration_days) AS average_subscription_duration
FROM subscription_portfolio
