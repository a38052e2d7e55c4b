-- uses: subscription_portfolio, student_360
SELECT p.product_category, CAST(count(*) AS BIGINT) AS students, CAST(count(s.average_normalized_grade) AS BIGINT) AS graded_students,
       avg(s.average_normalized_grade) AS average_grade, avg(s.courses_completed) AS average_completed_courses
FROM (SELECT DISTINCT student_id, product_category FROM subscription_portfolio
      WHERE student_id IS NOT NULL AND product_category IS NOT NULL) p
JOIN student_360 s ON s.student_id = p.student_id
GROUP BY p.product_category
