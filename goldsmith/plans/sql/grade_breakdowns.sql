-- uses: academic_performance
SELECT 'course' AS grouping, course_id AS group_id, CAST(count(*) AS BIGINT) AS enrollments, CAST(count(*) FILTER (WHERE has_grades) AS BIGINT) AS graded_enrollments,
       CAST(count(*) FILTER (WHERE NOT has_grades) AS BIGINT) AS ungraded_enrollments, avg(normalized_grade) AS average_grade,
       CAST(count(DISTINCT student_id) FILTER (WHERE enrollment_status = 'active') AS BIGINT) AS active_students
FROM academic_performance WHERE course_id IS NOT NULL GROUP BY course_id
UNION ALL
SELECT 'semester' AS grouping, semester_id AS group_id, CAST(count(*) AS BIGINT) AS enrollments, CAST(count(*) FILTER (WHERE has_grades) AS BIGINT) AS graded_enrollments,
       CAST(count(*) FILTER (WHERE NOT has_grades) AS BIGINT) AS ungraded_enrollments, avg(normalized_grade) AS average_grade,
       CAST(count(DISTINCT student_id) FILTER (WHERE enrollment_status = 'active') AS BIGINT) AS active_students
FROM academic_performance WHERE semester_id IS NOT NULL GROUP BY semester_id
UNION ALL
SELECT 'professor' AS grouping, professor_id AS group_id, CAST(count(*) AS BIGINT) AS enrollments, CAST(count(*) FILTER (WHERE has_grades) AS BIGINT) AS graded_enrollments,
       CAST(count(*) FILTER (WHERE NOT has_grades) AS BIGINT) AS ungraded_enrollments, avg(normalized_grade) AS average_grade,
       CAST(count(DISTINCT student_id) FILTER (WHERE enrollment_status = 'active') AS BIGINT) AS active_students
FROM academic_performance WHERE professor_id IS NOT NULL GROUP BY professor_id
