-- uses: product_sales
SELECT currency, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units_sold, (round_even(CAST(CAST(coalesce(sum(CAST(line_total AS DECIMAL(28,6))), 0) AS DOUBLE) AS DOUBLE) * 100, 0) / 100 + 0.0) AS product_sales_amount,
       CAST(count(DISTINCT invoice_id) AS BIGINT) AS product_invoice_count, avg(line_total) AS average_line_value
FROM product_sales WHERE currency IS NOT NULL GROUP BY currency
