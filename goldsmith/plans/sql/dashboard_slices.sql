-- uses: academic_performance, invoice_financial, subscription_portfolio, product_sales
WITH stored AS (SELECT DISTINCT semester_id, department, enrollment_status FROM academic_performance),
picks AS (
  SELECT DISTINCT CASE WHEN a THEN semester_id END AS semester_id, CASE WHEN b THEN department END AS department,
         CASE WHEN c THEN enrollment_status END AS enrollment_status
  FROM stored, (VALUES (true), (false)) x(a), (VALUES (true), (false)) y(b), (VALUES (true), (false)) z(c)
), matched AS (
  SELECT p.*, a.enrollment_id, a.student_id FROM picks p JOIN academic_performance a
  ON (p.semester_id IS NULL OR p.semester_id = a.semester_id) AND (p.department IS NULL OR p.department = a.department)
     AND (p.enrollment_status IS NULL OR p.enrollment_status = a.enrollment_status)
), chosen AS (
  SELECT semester_id, department, enrollment_status, count(*) AS enrollments, count(DISTINCT student_id) AS students,
         list(DISTINCT student_id) FILTER (WHERE student_id IS NOT NULL) AS ids
  FROM matched GROUP BY ALL
), members AS (SELECT semester_id, department, enrollment_status, unnest(ids) AS student_id FROM chosen),
selections AS (
  SELECT semester_id, department, enrollment_status, NULL AS currency FROM chosen
  UNION ALL
  SELECT DISTINCT m.semester_id, m.department, m.enrollment_status, i.currency
  FROM members m JOIN invoice_financial i USING (student_id) WHERE i.currency IS NOT NULL
), subscribed AS (
  SELECT m.semester_id, m.department, m.enrollment_status, count(*) AS n, count_if(s.is_active) AS active
  FROM members m JOIN subscription_portfolio s USING (student_id) GROUP BY ALL
), billed AS (
  SELECT s.semester_id, s.department, s.enrollment_status, s.currency, count(*) AS n, count_if(i.invoice_status = 'overdue') AS overdue,
         sum(CAST(i.invoice_total AS DECIMAL(28,6))) AS amount
  FROM selections s JOIN members m ON m.semester_id IS NOT DISTINCT FROM s.semester_id AND m.department IS NOT DISTINCT FROM s.department
       AND m.enrollment_status IS NOT DISTINCT FROM s.enrollment_status
  JOIN invoice_financial i ON i.student_id = m.student_id AND (s.currency IS NULL OR s.currency = i.currency) GROUP BY ALL
), sold AS (
  SELECT s.semester_id, s.department, s.enrollment_status, s.currency, sum(i.quantity) AS units, sum(CAST(i.line_total AS DECIMAL(28,6))) AS amount
  FROM selections s JOIN members m ON m.semester_id IS NOT DISTINCT FROM s.semester_id AND m.department IS NOT DISTINCT FROM s.department
       AND m.enrollment_status IS NOT DISTINCT FROM s.enrollment_status
  JOIN product_sales i ON i.student_id = m.student_id AND (s.currency IS NULL OR s.currency = i.currency) GROUP BY ALL
)
SELECT s.semester_id, s.department, s.enrollment_status, s.currency, c.enrollments, c.students,
       coalesce(u.n, 0) AS subscriptions, coalesce(u.active, 0) AS active_subscriptions,
       coalesce(b.n, 0) AS invoices, coalesce(b.overdue, 0) AS overdue_invoices, CAST(coalesce(p.units, 0) AS BIGINT) AS units_sold,
       CASE WHEN s.currency IS NOT NULL THEN round_even(CAST(coalesce(b.amount, 0) AS DOUBLE) * 100, 0) / 100 + 0.0 END AS invoiced_amount,
       CASE WHEN s.currency IS NOT NULL THEN round_even(CAST(coalesce(p.amount, 0) AS DOUBLE) * 100, 0) / 100 + 0.0 END AS sales_amount
FROM selections s
JOIN chosen c ON (s.semester_id, s.department, s.enrollment_status) IS NOT DISTINCT FROM (c.semester_id, c.department, c.enrollment_status)
LEFT JOIN subscribed u ON (s.semester_id, s.department, s.enrollment_status) IS NOT DISTINCT FROM (u.semester_id, u.department, u.enrollment_status)
LEFT JOIN billed b ON (s.semester_id, s.department, s.enrollment_status, s.currency) IS NOT DISTINCT FROM (b.semester_id, b.department, b.enrollment_status, b.currency)
LEFT JOIN sold p ON (s.semester_id, s.department, s.enrollment_status, s.currency) IS NOT DISTINCT FROM (p.semester_id, p.department, p.enrollment_status, p.currency)
