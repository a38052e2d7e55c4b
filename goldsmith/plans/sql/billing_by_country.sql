-- uses: invoice_financial
SELECT customer_country, currency, CAST(count(*) AS BIGINT) AS invoices,
       (round_even(CAST(CAST(coalesce(sum(CAST(invoice_total AS DECIMAL(28,6))), 0) AS DOUBLE) AS DOUBLE) * 100, 0) / 100 + 0.0) AS invoiced_amount,
       (round_even(CAST(CAST(coalesce(sum(CAST(paid_amount AS DECIMAL(28,6))), 0) AS DOUBLE) AS DOUBLE) * 100, 0) / 100 + 0.0) AS paid_amount,
       (round_even(CAST(CAST(coalesce(sum(CAST(outstanding_amount AS DECIMAL(28,6))), 0) AS DOUBLE) AS DOUBLE) * 100, 0) / 100 + 0.0) AS outstanding_amount,
       CAST(count(*) FILTER (WHERE is_outstanding) AS BIGINT) AS outstanding_invoices
FROM invoice_financial WHERE currency IS NOT NULL GROUP BY customer_country, currency
