-- uses: academic_performance
SELECT semester_id, CAST(count(*) AS BIGINT) AS enrollments, CAST(count(DISTINCT student_id) AS BIGINT) AS students,
       CAST(count(*) FILTER (WHERE enrollment_status = 'completed') AS DOUBLE) / count(*) AS completion_rate,
       CAST(count(*) FILTER (WHERE enrollment_status = 'failed') AS DOUBLE) / count(*) AS failure_rate,
       CAST(count(*) FILTER (WHERE enrollment_status = 'dropped') AS DOUBLE) / count(*) AS dropout_rate,
       avg(normalized_grade) AS average_grade
FROM academic_performance WHERE semester_id IS NOT NULL GROUP BY semester_id
