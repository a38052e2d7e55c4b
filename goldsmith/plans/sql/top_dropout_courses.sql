-- uses: academic_performance
WITH per_course AS (
  SELECT course_id, course_code, department, CAST(count(*) FILTER (WHERE enrollment_status = 'dropped') AS BIGINT) AS dropped_enrollments,
         CAST(count(*) AS BIGINT) AS enrollments
  FROM academic_performance WHERE course_id IS NOT NULL GROUP BY course_id, course_code, department
)
SELECT CAST(row_number() OVER (ORDER BY dropped_enrollments DESC, course_id ASC) AS BIGINT) AS rank, course_id,
       course_code, department, dropped_enrollments, enrollments,
       CAST(dropped_enrollments AS DOUBLE) / enrollments AS dropout_rate
FROM per_course WHERE dropped_enrollments > 0 ORDER BY dropped_enrollments DESC, course_id ASC LIMIT 10
