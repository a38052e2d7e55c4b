-- uses: grade_aggregates
WITH taken AS (
  SELECT e.student_id, e.semester_id, e.status, c.credits, g.normalized_grade AS grade
  FROM enrollments e LEFT JOIN courses c USING (course_id) LEFT JOIN grade_aggregates g USING (enrollment_id)
  WHERE e.student_id IS NOT NULL AND e.semester_id IS NOT NULL
), terms AS (SELECT DISTINCT student_id, semester_id FROM taken)
SELECT t.student_id, t.semester_id,
       count(*) FILTER (WHERE x.semester_id = t.semester_id) AS enrollments,
       CAST(coalesce(sum(credits) FILTER (WHERE x.semester_id = t.semester_id), 0) AS BIGINT) AS credits_attempted,
       CAST(coalesce(sum(credits) FILTER (WHERE x.semester_id = t.semester_id AND status = 'completed'), 0) AS BIGINT) AS credits_earned,
       sum(grade * credits) FILTER (WHERE x.semester_id = t.semester_id AND grade IS NOT NULL AND credits > 0)
         / sum(credits) FILTER (WHERE x.semester_id = t.semester_id AND grade IS NOT NULL AND credits > 0) AS term_average,
       CAST(coalesce(sum(credits) FILTER (WHERE status = 'completed'), 0) AS BIGINT) AS cumulative_credits_earned,
       sum(grade * credits) FILTER (WHERE grade IS NOT NULL AND credits > 0)
         / sum(credits) FILTER (WHERE grade IS NOT NULL AND credits > 0) AS cumulative_average
FROM terms t JOIN taken x ON x.student_id = t.student_id AND x.semester_id <= t.semester_id
GROUP BY t.student_id, t.semester_id
