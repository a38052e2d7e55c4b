SELECT subscription_id, customer_id, product_id, status, start_date, CASE WHEN end_date_quality_valid THEN end_date END AS end_date, end_date_quality_valid
FROM (
  SELECT *, (start_date IS NULL OR end_date IS NULL OR CAST(end_date AS DATE) >= CAST(start_date AS DATE)) AS end_date_quality_valid
  FROM (SELECT subscription_id, customer_id, product_id, status, CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(start_date, 'T', ' ') AS TIMESTAMP) END AS start_date, CASE WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(end_date, 'T', ' ') AS TIMESTAMP) END AS end_date FROM subscriptions)
)
