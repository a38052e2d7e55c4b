SELECT dimension, value, rows,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY rows DESC, value ASC) AS BIGINT) AS position
FROM (SELECT 'enrollment_status' AS dimension, status AS value, CAST(count(*) AS BIGINT) AS rows FROM enrollments WHERE status IS NOT NULL GROUP BY status UNION ALL SELECT 'invoice_status' AS dimension, status AS value, CAST(count(*) AS BIGINT) AS rows FROM invoices WHERE status IS NOT NULL GROUP BY status UNION ALL SELECT 'subscription_status' AS dimension, status AS value, CAST(count(*) AS BIGINT) AS rows FROM subscriptions WHERE status IS NOT NULL GROUP BY status UNION ALL SELECT 'opportunity_stage' AS dimension, stage AS value, CAST(count(*) AS BIGINT) AS rows FROM opportunities WHERE stage IS NOT NULL GROUP BY stage)
