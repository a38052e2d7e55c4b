SELECT customer_rows, non_null_refs, refs_matched, non_null_refs - refs_matched AS refs_unmatched, student_rows,
       students_matched, student_rows - students_matched AS students_unmatched, max_customers_per_student
FROM (
  SELECT (SELECT CAST(count(*) AS BIGINT) FROM customers) AS customer_rows,
         (SELECT CAST(count(external_ref) AS BIGINT) FROM customers) AS non_null_refs,
         (SELECT CAST(count(*) AS BIGINT) FROM customers WHERE external_ref IN (SELECT student_id FROM students)) AS refs_matched,
         (SELECT CAST(count(*) AS BIGINT) FROM students) AS student_rows,
         (SELECT CAST(count(*) AS BIGINT) FROM students WHERE student_id IN (SELECT external_ref FROM customers WHERE external_ref IS NOT NULL)) AS students_matched,
         (SELECT CAST(coalesce(max(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM customers WHERE external_ref IS NOT NULL GROUP BY external_ref)) AS max_customers_per_student
)
