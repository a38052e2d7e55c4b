-- uses: silver_subscriptions, silver_opportunities
SELECT 'subscriptions' AS table_name,
       (SELECT CAST(count(*) FILTER (WHERE (CASE WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(end_date, 'T', ' ') AS TIMESTAMP) END) < (CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(start_date, 'T', ' ') AS TIMESTAMP) END)) AS BIGINT) FROM subscriptions) AS source_inverted,
       (SELECT CAST(count(*) FILTER (WHERE end_date < start_date) AS BIGINT) FROM silver_subscriptions) AS silver_inverted,
       (SELECT CAST(count(*) FILTER (WHERE NOT end_date_quality_valid) AS BIGINT) FROM silver_subscriptions) AS flagged_invalid
UNION ALL
SELECT 'opportunities' AS table_name,
       (SELECT CAST(count(*) FILTER (WHERE (CASE WHEN regexp_full_match(close_date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(close_date, 'T', ' ') AS TIMESTAMP) END) < (CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(created_at, 'T', ' ') AS TIMESTAMP) END)) AS BIGINT) FROM opportunities) AS source_inverted,
       (SELECT CAST(count(*) FILTER (WHERE close_date < created_at) AS BIGINT) FROM silver_opportunities) AS silver_inverted,
       (SELECT CAST(count(*) FILTER (WHERE NOT close_date_quality_valid) AS BIGINT) FROM silver_opportunities) AS flagged_invalid
