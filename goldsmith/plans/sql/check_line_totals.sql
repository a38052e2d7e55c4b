SELECT 'invoice_items' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE abs(CAST(line_total AS DECIMAL(28,6)) - CAST(quantity AS DECIMAL(18,0)) * CAST(unit_price AS DECIMAL(18,6))) > 0.01) AS BIGINT) AS invalid_rows,
       CAST(max(abs(CAST(line_total AS DECIMAL(28,6)) - CAST(quantity AS DECIMAL(18,0)) * CAST(unit_price AS DECIMAL(18,6)))) AS DOUBLE) AS max_difference, count(*) FILTER (WHERE abs(CAST(line_total AS DECIMAL(28,6)) - CAST(quantity AS DECIMAL(18,0)) * CAST(unit_price AS DECIMAL(18,6))) > 0.01) = 0 AS is_valid
FROM invoice_items
