SELECT opportunity_id, account_id, name, stage, amount, created_at, CASE WHEN close_date_quality_valid THEN close_date END AS close_date, close_date_quality_valid
FROM (
  SELECT *, (created_at IS NULL OR close_date IS NULL OR CAST(close_date AS DATE) >= CAST(created_at AS DATE)) AS close_date_quality_valid
  FROM (SELECT opportunity_id, account_id, name, stage, amount, CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(created_at, 'T', ' ') AS TIMESTAMP) END AS created_at, CASE WHEN regexp_full_match(close_date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(close_date, 'T', ' ') AS TIMESTAMP) END AS close_date FROM opportunities)
)
