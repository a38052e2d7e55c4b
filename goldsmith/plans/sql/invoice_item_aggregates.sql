SELECT invoice_id, CAST(count(*) AS BIGINT) AS invoice_item_count,
       (round_even(CAST(CAST(coalesce(sum(CAST(line_total AS DECIMAL(28,6))), 0) AS DOUBLE) AS DOUBLE) * 100, 0) / 100 + 0.0) AS invoice_item_total
FROM invoice_items WHERE invoice_id IS NOT NULL GROUP BY invoice_id
