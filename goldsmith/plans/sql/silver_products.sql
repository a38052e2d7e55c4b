SELECT product_id, sku, name, category, monthly_price, active FROM products
