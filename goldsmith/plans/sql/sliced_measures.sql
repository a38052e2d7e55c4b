-- uses: academic_performance, invoice_financial
WITH pairs AS (
  SELECT DISTINCT department, student_id FROM academic_performance
  WHERE department IS NOT NULL AND student_id IS NOT NULL
), per_department AS (
  SELECT department, CAST(count(*) AS BIGINT) AS students FROM pairs GROUP BY department
)
SELECT p.department, f.currency, d.students, CAST(count(*) AS BIGINT) AS invoices, (round_even(CAST(CAST(coalesce(sum(CAST(f.invoice_total AS DECIMAL(28,6))), 0) AS DOUBLE) AS DOUBLE) * 100, 0) / 100 + 0.0) AS invoiced_amount,
       CAST(count(*) FILTER (WHERE f.invoice_status = 'overdue') AS BIGINT) AS overdue_invoices, CAST(count(*) FILTER (WHERE f.is_outstanding) AS BIGINT) AS outstanding_invoices
FROM pairs p JOIN invoice_financial f ON f.student_id = p.student_id JOIN per_department d ON d.department = p.department
WHERE f.currency IS NOT NULL GROUP BY p.department, f.currency, d.students
