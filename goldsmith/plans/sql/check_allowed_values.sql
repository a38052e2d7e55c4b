SELECT table_name, column_name, invalid_rows, invalid_values, invalid_rows = 0 AS is_valid FROM (
SELECT 'invoices' AS table_name, 'status' AS column_name, CAST(count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('paid', 'pending', 'overdue')) AS BIGINT) AS invalid_rows,
       coalesce(list(DISTINCT status ORDER BY status) FILTER (WHERE status IS NOT NULL AND status NOT IN ('paid', 'pending', 'overdue')), []::VARCHAR[]) AS invalid_values
FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'currency' AS column_name, CAST(count(*) FILTER (WHERE currency IS NOT NULL AND currency NOT IN ('ARS', 'BRL', 'CLP', 'COP', 'EUR', 'MXN', 'PEN', 'USD')) AS BIGINT) AS invalid_rows,
       coalesce(list(DISTINCT currency ORDER BY currency) FILTER (WHERE currency IS NOT NULL AND currency NOT IN ('ARS', 'BRL', 'CLP', 'COP', 'EUR', 'MXN', 'PEN', 'USD')), []::VARCHAR[]) AS invalid_values
FROM invoices
UNION ALL
SELECT 'subscriptions' AS table_name, 'status' AS column_name, CAST(count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('active', 'cancelled', 'paused')) AS BIGINT) AS invalid_rows,
       coalesce(list(DISTINCT status ORDER BY status) FILTER (WHERE status IS NOT NULL AND status NOT IN ('active', 'cancelled', 'paused')), []::VARCHAR[]) AS invalid_values
FROM subscriptions
UNION ALL
SELECT 'opportunities' AS table_name, 'stage' AS column_name, CAST(count(*) FILTER (WHERE stage IS NOT NULL AND stage NOT IN ('prospect', 'qualification', 'proposal', 'negotiation', 'won', 'lost')) AS BIGINT) AS invalid_rows,
       coalesce(list(DISTINCT stage ORDER BY stage) FILTER (WHERE stage IS NOT NULL AND stage NOT IN ('prospect', 'qualification', 'proposal', 'negotiation', 'won', 'lost')), []::VARCHAR[]) AS invalid_values
FROM opportunities
UNION ALL
SELECT 'enrollments' AS table_name, 'status' AS column_name, CAST(count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('active', 'completed', 'dropped', 'failed')) AS BIGINT) AS invalid_rows,
       coalesce(list(DISTINCT status ORDER BY status) FILTER (WHERE status IS NOT NULL AND status NOT IN ('active', 'completed', 'dropped', 'failed')), []::VARCHAR[]) AS invalid_values
FROM enrollments
)
