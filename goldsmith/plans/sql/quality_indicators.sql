-- uses: academic_performance, invoice_financial, subscription_portfolio, crm_opportunity
SELECT 'invalid_weight_sums' AS indicator, 'academic_performance' AS mart, CAST(count(*) FILTER (WHERE has_invalid_weight_sum) AS BIGINT) AS affected_rows FROM academic_performance
UNION ALL SELECT 'invoices_without_items', 'invoice_financial', CAST(count(*) FILTER (WHERE NOT has_invoice_items) AS BIGINT) FROM invoice_financial
UNION ALL SELECT 'invoices_without_payments', 'invoice_financial', CAST(count(*) FILTER (WHERE NOT has_payments) AS BIGINT) FROM invoice_financial
UNION ALL SELECT 'strict_item_mismatches', 'invoice_financial', CAST(count(*) FILTER (WHERE has_invoice_items AND NOT invoice_items_match_header) AS BIGINT) FROM invoice_financial
UNION ALL SELECT 'item_quality_alerts', 'invoice_financial', CAST(count(*) FILTER (WHERE NOT invoice_items_match_header) AS BIGINT) FROM invoice_financial
UNION ALL SELECT 'invalid_end_dates', 'subscription_portfolio', CAST(count(*) FILTER (WHERE invalid_end_date_flag) AS BIGINT) FROM subscription_portfolio
UNION ALL SELECT 'invalid_close_dates', 'crm_opportunity', CAST(count(*) FILTER (WHERE invalid_close_date_flag) AS BIGINT) FROM crm_opportunity
