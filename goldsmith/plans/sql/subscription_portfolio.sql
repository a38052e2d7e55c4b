-- uses: silver_subscriptions, silver_customers
SELECT s.subscription_id, s.customer_id, cu.external_ref AS student_id, cu.external_ref IS NOT NULL AS is_student_customer,
       cu.segment AS customer_segment, cu.country AS customer_country, cu.created_at AS customer_created_at,
       s.product_id, p.sku, p.name AS product_name, p.category AS product_category,
       (round_even(CAST(p.monthly_price AS DOUBLE) * 100, 0) / 100 + 0.0) AS product_monthly_price, p.active AS product_active, s.status AS subscription_status,
       s.start_date, s.end_date, CAST(floor((epoch_us(s.end_date) - epoch_us(s.start_date)) / 86400000000.0) AS BIGINT) AS duration_days,
       coalesce(s.status = 'active', false) AS is_active,
       NOT coalesce(s.end_date_quality_valid, false) AS invalid_end_date_flag
FROM silver_subscriptions s
LEFT JOIN silver_customers cu ON s.customer_id = cu.customer_id
LEFT JOIN products p ON s.product_id = p.product_id
