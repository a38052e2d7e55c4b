-- uses: product_sales
SELECT actual_rows, expected_rows, null_invoice_item_ids, duplicated_invoice_item_ids, missing_invoices, missing_customers, missing_products, missing_currencies, non_positive_quantities, negative_unit_prices, negative_line_totals, invalid_line_calculations, student_sales_lines, non_student_sales_lines, currency_count, product_category_count, actual_rows = expected_rows AND null_invoice_item_ids = 0 AND duplicated_invoice_item_ids = 0 AND missing_invoices = 0 AND missing_customers = 0 AND missing_products = 0 AND missing_currencies = 0 AND non_positive_quantities = 0 AND negative_unit_prices = 0 AND negative_line_totals = 0 AND invalid_line_calculations = 0 AS is_valid FROM (SELECT CAST(count(*) AS BIGINT) AS actual_rows, (SELECT CAST(count(*) AS BIGINT) FROM invoice_items) AS expected_rows, CAST(count(*) FILTER (WHERE invoice_item_id IS NULL) AS BIGINT) AS null_invoice_item_ids, CAST(count(*) - count(DISTINCT invoice_item_id) - CASE WHEN count(*) > count(invoice_item_id) THEN 1 ELSE 0 END AS BIGINT) AS duplicated_invoice_item_ids, CAST(count(*) FILTER (WHERE coalesce(issued_at IS NULL, false)) AS BIGINT) AS missing_invoices, CAST(count(*) FILTER (WHERE coalesce(customer_segment IS NULL, false)) AS BIGINT) AS missing_customers, CAST(count(*) FILTER (WHERE coalesce(sku IS NULL, false)) AS BIGINT) AS missing_products, CAST(count(*) FILTER (WHERE coalesce(currency IS NULL, false)) AS BIGINT) AS missing_currencies, CAST(count(*) FILTER (WHERE coalesce(quantity <= 0, false)) AS BIGINT) AS non_positive_quantities, CAST(count(*) FILTER (WHERE coalesce(unit_price < 0, false)) AS BIGINT) AS negative_unit_prices, CAST(count(*) FILTER (WHERE coalesce(line_total < 0, false)) AS BIGINT) AS negative_line_totals, CAST(count(*) FILTER (WHERE coalesce(abs(line_total - (round_even(CAST(quantity * unit_price AS DOUBLE) * 100, 0) / 100 + 0.0)) > 0.01, false)) AS BIGINT) AS invalid_line_calculations, CAST(count(*) FILTER (WHERE is_student_customer) AS BIGINT) AS student_sales_lines, CAST(count(*) FILTER (WHERE NOT is_student_customer) AS BIGINT) AS non_student_sales_lines, CAST(count(DISTINCT currency) AS BIGINT) AS currency_count, CAST(count(DISTINCT product_category) AS BIGINT) AS product_category_count FROM product_sales)
