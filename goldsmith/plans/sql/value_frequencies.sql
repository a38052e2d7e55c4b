SELECT 'enrollments' AS table_name, 'status' AS column_name, CAST(status AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS frequency FROM enrollments GROUP BY status
UNION ALL
SELECT 'subscriptions' AS table_name, 'status' AS column_name, CAST(status AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS frequency FROM subscriptions GROUP BY status
UNION ALL
SELECT 'invoices' AS table_name, 'status' AS column_name, CAST(status AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS frequency FROM invoices GROUP BY status
UNION ALL
SELECT 'invoices' AS table_name, 'currency' AS column_name, CAST(currency AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS frequency FROM invoices GROUP BY currency
UNION ALL
SELECT 'opportunities' AS table_name, 'stage' AS column_name, CAST(stage AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS frequency FROM opportunities GROUP BY stage
UNION ALL
SELECT 'activities' AS table_name, 'type' AS column_name, CAST(type AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS frequency FROM activities GROUP BY type
