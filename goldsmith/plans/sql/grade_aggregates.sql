SELECT enrollment_id, CAST(n AS BIGINT) AS assessment_count, ws AS weight_sum,
       CASE WHEN ws <> 0 THEN num / ws END AS normalized_grade,
       true AS has_grades, abs(ws - 1) > 0.01 AS has_invalid_weight_sum
FROM (
  SELECT enrollment_id, count(*) AS n,
         CAST(coalesce(sum(CAST(weight AS DECIMAL(18,6))), 0) AS DOUBLE) AS ws,
         CAST(sum(CAST(score AS DECIMAL(18,6)) * CAST(weight AS DECIMAL(18,6))) AS DOUBLE) AS num
  FROM grades WHERE enrollment_id IS NOT NULL GROUP BY enrollment_id
)
