-- uses: academic_performance
SELECT CAST(count(*) AS BIGINT) AS enrollments, CAST(count(DISTINCT student_id) AS BIGINT) AS students,
       coalesce(CAST(count(*) FILTER (WHERE enrollment_status = 'completed') AS DOUBLE) / nullif(count(*), 0), 0.0) AS completion_rate,
       coalesce(CAST(count(*) FILTER (WHERE enrollment_status = 'failed') AS DOUBLE) / nullif(count(*), 0), 0.0) AS failure_rate,
       coalesce(CAST(count(*) FILTER (WHERE enrollment_status = 'dropped') AS DOUBLE) / nullif(count(*), 0), 0.0) AS dropout_rate,
       coalesce(CAST(count(*) FILTER (WHERE enrollment_status = 'active') AS DOUBLE) / nullif(count(*), 0), 0.0) AS active_rate,
       avg(normalized_grade) AS average_grade, CAST(count(*) FILTER (WHERE has_invalid_weight_sum) AS BIGINT) AS invalid_weight_enrollments
FROM academic_performance
