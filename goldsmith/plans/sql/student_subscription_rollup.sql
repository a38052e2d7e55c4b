-- uses: subscription_portfolio
SELECT student_id, CAST(count(*) AS BIGINT) AS subscription_count, CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS active_subscription_count,
       CAST(count(*) FILTER (WHERE subscription_status = 'paused') AS BIGINT) AS paused_subscription_count,
       CAST(count(*) FILTER (WHERE subscription_status = 'cancelled') AS BIGINT) AS cancelled_subscription_count,
       CAST(count(*) FILTER (WHERE invalid_end_date_flag) AS BIGINT) AS invalid_end_date_count,
       CAST(count(DISTINCT product_category) AS BIGINT) AS subscription_product_category_count,
       avg(duration_days) AS average_subscription_duration_days
FROM subscription_portfolio WHERE student_id IS NOT NULL GROUP BY student_id
