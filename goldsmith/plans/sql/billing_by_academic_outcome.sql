-- uses: student_360
SELECT grade_band, CAST(count(*) AS BIGINT) AS students, CAST(count(*) FILTER (WHERE has_overdue_invoices) AS BIGINT) AS students_with_overdue,
       CAST(coalesce(sum(invoice_count), 0) AS BIGINT) AS invoices,
       CAST(coalesce(sum(overdue_invoice_count), 0) AS BIGINT) AS overdue_invoices,
       CAST(coalesce(sum(outstanding_invoice_count), 0) AS BIGINT) AS outstanding_invoices,
       coalesce(CAST(coalesce(sum(overdue_invoice_count), 0) AS DOUBLE) / nullif(coalesce(sum(invoice_count), 0), 0), 0.0) AS overdue_rate
FROM (
  SELECT *, CASE WHEN average_normalized_grade IS NULL THEN 'no grade'
                 WHEN average_normalized_grade < 60 THEN 'below 60'
                 WHEN average_normalized_grade < 70 THEN '60 to 70'
                 WHEN average_normalized_grade < 80 THEN '70 to 80'
                 ELSE '80 and above' END AS grade_band
  FROM student_360
) GROUP BY grade_band
