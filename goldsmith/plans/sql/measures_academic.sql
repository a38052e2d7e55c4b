-- uses: academic_performance
SELECT CAST(count(*) FILTER (WHERE enrollment_status = 'completed') AS BIGINT) AS completed_enrollments, CAST(count(*) FILTER (WHERE enrollment_status = 'failed') AS BIGINT) AS failed_enrollments,
       CAST(count(*) FILTER (WHERE enrollment_status = 'dropped') AS BIGINT) AS dropped_enrollments,
       coalesce(CAST(count(*) FILTER (WHERE enrollment_status = 'completed') AS DOUBLE) / nullif(count(*), 0), 0.0) AS completion_rate, coalesce(CAST(count(*) FILTER (WHERE enrollment_status = 'failed') AS DOUBLE) / nullif(count(*), 0), 0.0) AS failure_rate,
       coalesce(CAST(count(*) FILTER (WHERE enrollment_status = 'dropped') AS DOUBLE) / nullif(count(*), 0), 0.0) AS dropout_rate, avg(normalized_grade) AS average_normalized_grade,
       CAST(count(*) FILTER (WHERE has_invalid_weight_sum) AS BIGINT) AS invalid_grade_weights, coalesce(CAST(count(*) FILTER (WHERE has_invalid_weight_sum) AS DOUBLE) / nullif(count(*), 0), 0.0) AS invalid_grade_weight_rate
FROM academic_performance
