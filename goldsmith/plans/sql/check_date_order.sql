-- uses: silver_invoices, silver_subscriptions, silver_opportunities
SELECT *, invalid_rows = 0 AS is_valid FROM (
SELECT 'invoices' AS table_name, 'issued_at' AS start_column, 'due_at' AS end_column,
       CAST(count(*) FILTER (WHERE due_at < issued_at) AS BIGINT) AS invalid_rows FROM silver_invoices
UNION ALL
SELECT 'subscriptions' AS table_name, 'start_date' AS start_column, 'end_date' AS end_column,
       CAST(count(*) FILTER (WHERE end_date < start_date) AS BIGINT) AS invalid_rows FROM silver_subscriptions
UNION ALL
SELECT 'opportunities' AS table_name, 'created_at' AS start_column, 'close_date' AS end_column,
       CAST(count(*) FILTER (WHERE close_date < created_at) AS BIGINT) AS invalid_rows FROM silver_opportunities
)
