-- uses: silver_invoices
SELECT li.invoice_item_id, li.invoice_id, i.customer_id, cu.external_ref AS student_id,
       cu.external_ref IS NOT NULL AS is_student_customer, cu.segment AS customer_segment,
       cu.country AS customer_country, li.product_id, p.sku, p.name AS product_name, p.category AS product_category,
       (round_even(CAST(p.monthly_price AS DOUBLE) * 100, 0) / 100 + 0.0) AS product_monthly_price, p.active AS product_active, i.issued_at,
       i.status AS invoice_status, i.currency, li.quantity, (round_even(CAST(li.unit_price AS DOUBLE) * 100, 0) / 100 + 0.0) AS unit_price,
       (round_even(CAST(li.line_total AS DOUBLE) * 100, 0) / 100 + 0.0) AS line_total
FROM invoice_items li
LEFT JOIN silver_invoices i ON li.invoice_id = i.invoice_id
LEFT JOIN customers cu ON i.customer_id = cu.customer_id
LEFT JOIN products p ON li.product_id = p.product_id
