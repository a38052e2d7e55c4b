-- uses: silver_enrollments, grade_aggregates
SELECT e.enrollment_id, e.student_id, b.customer_id, e.course_id, c.code AS course_code, c.name AS course_name,
       c.department, c.credits, c.professor_id, e.semester_id, e.enrolled_at, e.status AS enrollment_status,
       CAST(coalesce(g.assessment_count, 0) AS BIGINT) AS assessment_count, g.weight_sum, g.normalized_grade,
       coalesce(g.has_grades, false) AS has_grades, coalesce(g.has_invalid_weight_sum, false) AS has_invalid_weight_sum
FROM silver_enrollments e
LEFT JOIN courses c ON e.course_id = c.course_id
LEFT JOIN (SELECT external_ref AS student_id, min(customer_id) AS customer_id FROM customers
           WHERE external_ref IS NOT NULL GROUP BY external_ref) b ON e.student_id = b.student_id
LEFT JOIN grade_aggregates g ON e.enrollment_id = g.enrollment_id
