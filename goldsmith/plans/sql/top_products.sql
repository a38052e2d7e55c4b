-- uses: product_sales
WITH chosen AS (
  SELECT currency FROM product_sales WHERE currency IS NOT NULL GROUP BY currency
  ORDER BY count(*) DESC, currency ASC LIMIT 1
), per_product AS (
  SELECT ps.currency, product_id, sku, product_name, (round_even(CAST(CAST(coalesce(sum(CAST(line_total AS DECIMAL(28,6))), 0) AS DOUBLE) AS DOUBLE) * 100, 0) / 100 + 0.0) AS sales_amount,
         CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, CAST(count(DISTINCT invoice_id) AS BIGINT) AS invoices
  FROM product_sales ps JOIN chosen ON ps.currency = chosen.currency
  WHERE product_id IS NOT NULL GROUP BY ps.currency, product_id, sku, product_name
)
SELECT CAST(row_number() OVER (ORDER BY sales_amount DESC, product_id ASC) AS BIGINT) AS rank, currency, product_id,
       sku, product_name, sales_amount, units, invoices
FROM per_product ORDER BY sales_amount DESC, product_id ASC LIMIT 10
