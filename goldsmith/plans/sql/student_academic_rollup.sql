-- uses: academic_performance
SELECT student_id, CAST(count(*) AS BIGINT) AS courses_enrolled, CAST(count(*) FILTER (WHERE enrollment_status = 'completed') AS BIGINT) AS courses_completed,
       CAST(count(*) FILTER (WHERE enrollment_status = 'active') AS BIGINT) AS courses_active, CAST(count(*) FILTER (WHERE enrollment_status = 'failed') AS BIGINT) AS courses_failed,
       CAST(count(*) FILTER (WHERE enrollment_status = 'dropped') AS BIGINT) AS courses_dropped,
       CAST(coalesce(sum(credits), 0) AS BIGINT) AS total_credits_enrolled,
       CAST(coalesce(sum(credits) FILTER (WHERE enrollment_status = 'completed'), 0) AS BIGINT) AS total_credits_completed,
       CAST(coalesce(sum(assessment_count), 0) AS BIGINT) AS assessment_count,
       CAST(count(*) FILTER (WHERE has_grades) AS BIGINT) AS enrollments_with_grades, CAST(count(*) FILTER (WHERE has_invalid_weight_sum) AS BIGINT) AS enrollments_with_invalid_weight_sum,
       avg(normalized_grade) AS average_normalized_grade
FROM academic_performance WHERE student_id IS NOT NULL GROUP BY student_id
