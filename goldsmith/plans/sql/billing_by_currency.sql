-- uses: invoice_financial
SELECT currency, CAST(count(*) AS BIGINT) AS invoices, (round_even(CAST(CAST(coalesce(sum(CAST(invoice_total AS DECIMAL(28,6))), 0) AS DOUBLE) AS DOUBLE) * 100, 0) / 100 + 0.0) AS invoiced_amount, (round_even(CAST(CAST(coalesce(sum(CAST(paid_amount AS DECIMAL(28,6))), 0) AS DOUBLE) AS DOUBLE) * 100, 0) / 100 + 0.0) AS paid_amount,
       (round_even(CAST(CAST(coalesce(sum(CAST(outstanding_amount AS DECIMAL(28,6))), 0) AS DOUBLE) AS DOUBLE) * 100, 0) / 100 + 0.0) AS outstanding_amount, (round_even(CAST(CAST(coalesce(sum(CAST(overpayment_amount AS DECIMAL(28,6))), 0) AS DOUBLE) AS DOUBLE) * 100, 0) / 100 + 0.0) AS overpayment_amount,
       CAST(count(*) FILTER (WHERE is_outstanding) AS BIGINT) AS outstanding_invoices, CAST(count(*) FILTER (WHERE outstanding_amount > 0) AS BIGINT) AS positive_balance_invoices,
       CAST(count(*) FILTER (WHERE invoice_status = 'overdue') AS BIGINT) AS overdue_invoices, coalesce(CAST(count(*) FILTER (WHERE invoice_status = 'overdue') AS DOUBLE) / nullif(count(*), 0), 0.0) AS overdue_rate,
       CAST(count(*) FILTER (WHERE NOT has_invoice_items) AS BIGINT) AS invoices_without_items, CAST(count(*) FILTER (WHERE NOT has_payments) AS BIGINT) AS invoices_without_payments,
       CAST(count(*) FILTER (WHERE has_invoice_items AND NOT invoice_items_match_header) AS BIGINT) AS strict_item_mismatches,
       CAST(count(*) FILTER (WHERE NOT invoice_items_match_header) AS BIGINT) AS item_quality_alerts
FROM invoice_financial WHERE currency IS NOT NULL GROUP BY currency
