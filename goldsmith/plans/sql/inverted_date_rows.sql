SELECT 'invoices' AS table_name, row_id, start_value, end_value, CAST(floor((epoch_us(end_value) - epoch_us(start_value)) / 86400000000.0) AS BIGINT) AS difference_days
FROM (SELECT invoice_id AS row_id, CASE WHEN regexp_full_match(issued_at, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(issued_at, 'T', ' ') AS TIMESTAMP) END AS start_value, CASE WHEN regexp_full_match(due_at, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(due_at, 'T', ' ') AS TIMESTAMP) END AS end_value FROM invoices)
WHERE end_value < start_value
UNION ALL
SELECT 'subscriptions' AS table_name, row_id, start_value, end_value, CAST(floor((epoch_us(end_value) - epoch_us(start_value)) / 86400000000.0) AS BIGINT) AS difference_days
FROM (SELECT subscription_id AS row_id, CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(start_date, 'T', ' ') AS TIMESTAMP) END AS start_value, CASE WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(end_date, 'T', ' ') AS TIMESTAMP) END AS end_value FROM subscriptions)
WHERE end_value < start_value
UNION ALL
SELECT 'opportunities' AS table_name, row_id, start_value, end_value, CAST(floor((epoch_us(end_value) - epoch_us(start_value)) / 86400000000.0) AS BIGINT) AS difference_days
FROM (SELECT opportunity_id AS row_id, CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(created_at, 'T', ' ') AS TIMESTAMP) END AS start_value, CASE WHEN regexp_full_match(close_date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(close_date, 'T', ' ') AS TIMESTAMP) END AS end_value FROM opportunities)
WHERE end_value < start_value
