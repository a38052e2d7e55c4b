WITH listed AS (SELECT semester_id, code, row_number() OVER (ORDER BY semester_id) AS nth FROM semesters),
attended AS (SELECT DISTINCT student_id, semester_id FROM enrollments JOIN listed USING (semester_id) WHERE student_id IS NOT NULL),
cohorts AS (SELECT student_id, min(semester_id) AS cohort FROM attended GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS n FROM cohorts GROUP BY 1),
kept AS (SELECT cohort, semester_id, count(*) AS n FROM attended JOIN cohorts USING (student_id) GROUP BY 1, 2)
SELECT s.cohort AS cohort_semester_id, l.semester_id, c.code AS cohort_code, l.code AS semester_code, l.nth - c.nth AS semesters_later,
       s.n AS cohort_students, coalesce(k.n, 0) AS retained_students, coalesce(k.n, 0) / s.n AS retention_rate
FROM sizes s JOIN listed c ON c.semester_id = s.cohort JOIN listed l ON l.nth >= c.nth
LEFT JOIN kept k ON k.cohort = s.cohort AND k.semester_id = l.semester_id
