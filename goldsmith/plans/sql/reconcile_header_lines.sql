SELECT CAST(count(*) AS BIGINT) AS invoices, CAST(count(*) FILTER (WHERE l.invoice_id IS NULL) AS BIGINT) AS invoices_without_lines,
       CAST(count(*) FILTER (WHERE abs(CAST(i.total AS DECIMAL(28,6)) - coalesce(l.line_sum, 0)) > 0.01) AS BIGINT) AS mismatches,
       CAST(count(*) FILTER (WHERE abs(CAST(i.total AS DECIMAL(28,6)) - coalesce(l.line_sum, 0)) <= 0.01) AS BIGINT) AS matches
FROM invoices i LEFT JOIN (
  SELECT invoice_id, coalesce(sum(CAST(line_total AS DECIMAL(28,6))), 0) AS line_sum FROM invoice_items
  WHERE invoice_id IS NOT NULL GROUP BY invoice_id
) l ON i.invoice_id = l.invoice_id
