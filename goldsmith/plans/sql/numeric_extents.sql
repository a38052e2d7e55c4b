SELECT 'courses' AS table_name, 'credits' AS column_name, CAST(min(credits) AS DOUBLE) AS min_value,
       CAST(max(credits) AS DOUBLE) AS max_value, CAST(count(*) FILTER (WHERE credits IS NULL) AS BIGINT) AS null_count FROM courses
UNION ALL
SELECT 'grades' AS table_name, 'score' AS column_name, CAST(min(score) AS DOUBLE) AS min_value,
       CAST(max(score) AS DOUBLE) AS max_value, CAST(count(*) FILTER (WHERE score IS NULL) AS BIGINT) AS null_count FROM grades
UNION ALL
SELECT 'grades' AS table_name, 'weight' AS column_name, CAST(min(weight) AS DOUBLE) AS min_value,
       CAST(max(weight) AS DOUBLE) AS max_value, CAST(count(*) FILTER (WHERE weight IS NULL) AS BIGINT) AS null_count FROM grades
UNION ALL
SELECT 'products' AS table_name, 'monthly_price' AS column_name, CAST(min(monthly_price) AS DOUBLE) AS min_value,
       CAST(max(monthly_price) AS DOUBLE) AS max_value, CAST(count(*) FILTER (WHERE monthly_price IS NULL) AS BIGINT) AS null_count FROM products
UNION ALL
SELECT 'invoices' AS table_name, 'total' AS column_name, CAST(min(total) AS DOUBLE) AS min_value,
       CAST(max(total) AS DOUBLE) AS max_value, CAST(count(*) FILTER (WHERE total IS NULL) AS BIGINT) AS null_count FROM invoices
UNION ALL
SELECT 'invoice_items' AS table_name, 'quantity' AS column_name, CAST(min(quantity) AS DOUBLE) AS min_value,
       CAST(max(quantity) AS DOUBLE) AS max_value, CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS null_count FROM invoice_items
UNION ALL
SELECT 'invoice_items' AS table_name, 'unit_price' AS column_name, CAST(min(unit_price) AS DOUBLE) AS min_value,
       CAST(max(unit_price) AS DOUBLE) AS max_value, CAST(count(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS null_count FROM invoice_items
UNION ALL
SELECT 'invoice_items' AS table_name, 'line_total' AS column_name, CAST(min(line_total) AS DOUBLE) AS min_value,
       CAST(max(line_total) AS DOUBLE) AS max_value, CAST(count(*) FILTER (WHERE line_total IS NULL) AS BIGINT) AS null_count FROM invoice_items
UNION ALL
SELECT 'payments' AS table_name, 'amount' AS column_name, CAST(min(amount) AS DOUBLE) AS min_value,
       CAST(max(amount) AS DOUBLE) AS max_value, CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS null_count FROM payments
UNION ALL
SELECT 'opportunities' AS table_name, 'amount' AS column_name, CAST(min(amount) AS DOUBLE) AS min_value,
       CAST(max(amount) AS DOUBLE) AS max_value, CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS null_count FROM opportunities
