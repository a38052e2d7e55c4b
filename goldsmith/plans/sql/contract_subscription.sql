-- uses: subscription_portfolio
SELECT actual_rows, expected_rows, null_subscription_ids, duplicated_subscription_ids, missing_customers, missing_products, missing_statuses, missing_start_dates, negative_monthly_prices, negative_durations, invalid_dates_still_present, invalid_valid_date_orders, invalid_active_flags, invalid_student_flags, active_subscriptions, paused_subscriptions, cancelled_subscriptions, student_subscriptions, non_student_subscriptions, invalid_end_dates, subscriptions_without_end_date, inactive_product_subscriptions, product_category_count, average_duration_days, actual_rows = expected_rows AND null_subscription_ids = 0 AND duplicated_subscription_ids = 0 AND missing_customers = 0 AND missing_products = 0 AND missing_statuses = 0 AND missing_start_dates = 0 AND negative_monthly_prices = 0 AND negative_durations = 0 AND invalid_dates_still_present = 0 AND invalid_valid_date_orders = 0 AND invalid_active_flags = 0 AND invalid_student_flags = 0 AS is_valid FROM (SELECT CAST(count(*) AS BIGINT) AS actual_rows, (SELECT CAST(count(*) AS BIGINT) FROM subscriptions) AS expected_rows, CAST(count(*) FILTER (WHERE subscription_id IS NULL) AS BIGINT) AS null_subscription_ids, CAST(count(*) - count(DISTINCT subscription_id) - CASE WHEN count(*) > count(subscription_id) THEN 1 ELSE 0 END AS BIGINT) AS duplicated_subscription_ids, CAST(count(*) FILTER (WHERE coalesce(customer_segment IS NULL, false)) AS BIGINT) AS missing_customers, CAST(count(*) FILTER (WHERE coalesce(sku IS NULL, false)) AS BIGINT) AS missing_products, CAST(count(*) FILTER (WHERE coalesce(subscription_status IS NULL, false)) AS BIGINT) AS missing_statuses, CAST(count(*) FILTER (WHERE coalesce(start_date IS NULL, false)) AS BIGINT) AS missing_start_dates, CAST(count(*) FILTER (WHERE coalesce(product_monthly_price < 0, false)) AS BIGINT) AS negative_monthly_prices, CAST(count(*) FILTER (WHERE coalesce(duration_days < 0, false)) AS BIGINT) AS negative_durations, CAST(count(*) FILTER (WHERE coalesce(invalid_end_date_flag AND end_date IS NOT NULL, false)) AS BIGINT) AS invalid_dates_still_present, CAST(count(*) FILTER (WHERE coalesce(end_date < start_date, false)) AS BIGINT) AS invalid_valid_date_orders, CAST(count(*) FILTER (WHERE coalesce(is_active IS DISTINCT FROM coalesce(subscription_status = 'active', false), false)) AS BIGINT) AS invalid_active_flags, CAST(count(*) FILTER (WHERE coalesce(is_student_customer IS DISTINCT FROM (student_id IS NOT NULL), false)) AS BIGINT) AS invalid_student_flags, CAST(count(*) FILTER (WHERE subscription_status = 'active') AS BIGINT) AS active_subscriptions, CAST(count(*) FILTER (WHERE subscription_status = 'paused') AS BIGINT) AS paused_subscriptions, CAST(count(*) FILTER (WHERE subscription_status = 'cancelled') AS BIGINT) AS cancelled_subscriptions, CAST(count(*) FILTER (WHERE is_student_customer) AS BIGINT) AS student_subscriptions, CAST(count(*) FILTER (WHERE NOT is_student_customer) AS BIGINT) AS non_student_subscriptions, CAST(count(*) FILTER (WHERE invalid_end_date_flag) AS BIGINT) AS invalid_end_dates, CAST(count(*) FILTER (WHERE end_date IS NULL) AS BIGINT) AS subscriptions_without_end_date, CAST(count(*) FILTER (WHERE product_active = false) AS BIGINT) AS inactive_product_subscriptions, CAST(count(DISTINCT product_category) AS BIGINT) AS product_category_count, (round_even(CAST(avg(duration_days) AS DOUBLE) * 100, 0) / 100 + 0.0) AS average_duration_days FROM subscription_portfolio)
