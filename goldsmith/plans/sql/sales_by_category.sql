-- uses: product_sales
SELECT currency, product_category, CAST(count(*) AS BIGINT) AS lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       (round_even(CAST(CAST(coalesce(sum(CAST(line_total AS DECIMAL(28,6))), 0) AS DOUBLE) AS DOUBLE) * 100, 0) / 100 + 0.0) AS sales_amount, CAST(count(DISTINCT product_id) AS BIGINT) AS products
FROM product_sales WHERE currency IS NOT NULL GROUP BY currency, product_category
