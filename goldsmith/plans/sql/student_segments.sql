-- uses: student_360
SELECT customer_segment, has_active_subscription, CAST(count(*) AS BIGINT) AS students, avg(courses_completed) AS average_completed_courses,
       avg(average_normalized_grade) AS average_grade
FROM student_360 GROUP BY customer_segment, has_active_subscription
