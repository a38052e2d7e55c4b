-- uses: grade_aggregates
SELECT 'grades' AS table_name, 'warning' AS severity, CAST(count(*) AS BIGINT) AS groups_checked, CAST(count(*) FILTER (WHERE has_invalid_weight_sum) AS BIGINT) AS invalid_groups,
       min(weight_sum) AS min_weight_sum, max(weight_sum) AS max_weight_sum, count(*) FILTER (WHERE has_invalid_weight_sum) = 0 AS is_valid
FROM grade_aggregates
