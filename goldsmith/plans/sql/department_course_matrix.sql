-- uses: academic_performance
SELECT 'course' AS level, department, course_id, CAST(count(*) AS BIGINT) AS enrollments, avg(normalized_grade) AS average_grade
FROM academic_performance GROUP BY department, course_id
UNION ALL
SELECT 'department', department, CAST(NULL AS BIGINT), CAST(count(*) AS BIGINT), avg(normalized_grade) FROM academic_performance GROUP BY department
UNION ALL
SELECT 'total', CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), CAST(count(*) AS BIGINT), avg(normalized_grade) FROM academic_performance
