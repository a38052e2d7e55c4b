-- uses: subscription_portfolio
SELECT product_category, CAST(count(*) AS BIGINT) AS subscriptions,
       CAST(count(*) FILTER (WHERE subscription_status = 'cancelled') AS BIGINT) AS cancelled_subscriptions,
       CAST(count(*) FILTER (WHERE subscription_status = 'paused') AS BIGINT) AS paused_subscriptions,
       CAST(count(*) FILTER (WHERE subscription_status = 'cancelled') AS DOUBLE) / count(*) AS cancellation_rate,
       CAST(count(*) FILTER (WHERE subscription_status = 'paused') AS DOUBLE) / count(*) AS pause_rate,
       avg(duration_days) FILTER (WHERE subscription_status = 'cancelled') AS average_cancelled_duration_days
FROM subscription_portfolio WHERE product_category IS NOT NULL GROUP BY product_category
