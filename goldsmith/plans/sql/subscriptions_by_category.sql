-- uses: subscription_portfolio
SELECT product_category, CAST(count(*) AS BIGINT) AS subscriptions, CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS active_subscriptions,
       coalesce(CAST(count(*) FILTER (WHERE is_active) AS DOUBLE) / nullif(count(*), 0), 0.0) AS active_rate
FROM subscription_portfolio WHERE product_category IS NOT NULL GROUP BY product_category
