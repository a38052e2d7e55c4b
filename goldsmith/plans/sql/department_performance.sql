-- uses: academic_performance
SELECT department, CAST(count(*) AS BIGINT) AS graded_enrollments, CAST(count(DISTINCT student_id) AS BIGINT) AS students,
       avg(normalized_grade) AS average_grade, coalesce(CAST(count(*) FILTER (WHERE enrollment_status = 'completed') AS DOUBLE) / nullif(count(*), 0), 0.0) AS completion_rate
FROM academic_performance WHERE has_grades AND department IS NOT NULL GROUP BY department
