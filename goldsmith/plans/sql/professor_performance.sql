-- uses: academic_performance
SELECT a.professor_id, any_value(p.first_name || ' ' || p.last_name) AS professor_name,
       CAST(count(DISTINCT a.course_id) AS BIGINT) AS courses, CAST(count(DISTINCT a.student_id) AS BIGINT) AS students,
       CAST(count(*) AS BIGINT) AS enrollments, CAST(count(*) FILTER (WHERE a.has_grades) AS BIGINT) AS graded_enrollments,
       avg(a.normalized_grade) AS average_grade,
       CAST(count(*) FILTER (WHERE a.enrollment_status = 'dropped') AS BIGINT) AS dropped_enrollments,
       CAST(count(*) FILTER (WHERE a.enrollment_status = 'dropped') AS DOUBLE) / count(*) AS dropout_rate
FROM academic_performance a LEFT JOIN professors p ON p.professor_id = a.professor_id
WHERE a.professor_id IS NOT NULL GROUP BY a.professor_id
