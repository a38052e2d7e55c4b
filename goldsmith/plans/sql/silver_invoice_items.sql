SELECT invoice_item_id, invoice_id, product_id, quantity, unit_price, line_total FROM invoice_items
