-- uses: invoice_financial, silver_payments
SELECT currency, CAST(count(*) AS BIGINT) AS invoices,
       CAST(count(*) FILTER (WHERE settled AND in_time) AS BIGINT) AS paid_on_time,
       CAST(count(*) FILTER (WHERE settled AND NOT in_time) AS BIGINT) AS paid_late,
       CAST(count(*) FILTER (WHERE has_payments AND is_outstanding) AS BIGINT) AS part_paid,
       CAST(count(*) FILTER (WHERE NOT has_payments) AS BIGINT) AS unpaid,
       coalesce(CAST(count(*) FILTER (WHERE settled AND in_time) AS DOUBLE) / nullif(count(*) FILTER (WHERE settled), 0), 0.0) AS on_time_rate,
       avg(date_diff('day', CAST(due_at AS DATE), CAST(last_payment_at AS DATE))) FILTER (WHERE settled AND NOT in_time) AS average_days_late
FROM (
  SELECT f.*, NOT is_outstanding AND has_payments AND due_at IS NOT NULL AS settled,
         coalesce(round(invoice_total - (
           SELECT round_even(CAST(sum(x.amount) AS DOUBLE) * 100, 0) / 100
           FROM (SELECT DISTINCT p.payment_id, p.invoice_id, p.paid_at, CAST(p.amount AS DECIMAL(28,6)) AS amount FROM silver_payments p) x
           WHERE x.invoice_id = f.invoice_id AND CAST(x.paid_at AS DATE) <= CAST(f.due_at AS DATE)), 2) <= 0.01, false) AS in_time
  FROM invoice_financial f WHERE currency IS NOT NULL)
GROUP BY currency
