-- uses: academic_performance
SELECT actual_rows, expected_rows, null_enrollment_ids, duplicated_enrollment_ids, missing_customers, missing_courses, missing_professors, missing_semesters, zero_weight_sums, invalid_normalized_grades, actual_rows = expected_rows AND null_enrollment_ids = 0 AND duplicated_enrollment_ids = 0 AND missing_customers = 0 AND missing_courses = 0 AND missing_professors = 0 AND missing_semesters = 0 AND zero_weight_sums = 0 AND invalid_normalized_grades = 0 AS is_valid FROM (SELECT CAST(count(*) AS BIGINT) AS actual_rows, (SELECT CAST(count(*) AS BIGINT) FROM enrollments) AS expected_rows, CAST(count(*) FILTER (WHERE enrollment_id IS NULL) AS BIGINT) AS null_enrollment_ids, CAST(count(*) - count(DISTINCT enrollment_id) - CASE WHEN count(*) > count(enrollment_id) THEN 1 ELSE 0 END AS BIGINT) AS duplicated_enrollment_ids, CAST(count(*) FILTER (WHERE coalesce(customer_id IS NULL, false)) AS BIGINT) AS missing_customers, CAST(count(*) FILTER (WHERE coalesce(course_name IS NULL, false)) AS BIGINT) AS missing_courses, CAST(count(*) FILTER (WHERE coalesce(professor_id IS NULL, false)) AS BIGINT) AS missing_professors, CAST(count(*) FILTER (WHERE coalesce(semester_id IS NULL, false)) AS BIGINT) AS missing_semesters, CAST(count(*) FILTER (WHERE coalesce(has_grades AND weight_sum = 0, false)) AS BIGINT) AS zero_weight_sums, CAST(count(*) FILTER (WHERE coalesce(normalized_grade < 0 OR normalized_grade > 100, false)) AS BIGINT) AS invalid_normalized_grades FROM academic_performance)
