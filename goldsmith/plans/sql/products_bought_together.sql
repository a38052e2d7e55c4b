WITH sold AS (SELECT DISTINCT invoice_id, product_id FROM invoice_items WHERE invoice_id IS NOT NULL AND product_id IS NOT NULL),
single AS (SELECT product_id, count(*) AS n FROM sold GROUP BY 1),
pairs AS (SELECT a.product_id AS a, b.product_id AS b, count(*) AS n FROM sold a JOIN sold b ON a.invoice_id = b.invoice_id AND a.product_id < b.product_id GROUP BY 1, 2),
total AS (SELECT count(DISTINCT invoice_id) AS n FROM sold)
SELECT p.a AS product_a, p.b AS product_b, pa.name AS name_a, pb.name AS name_b, sa.n AS invoices_a, sb.n AS invoices_b, p.n AS invoices_together,
       p.n / total.n AS support, p.n / sa.n AS confidence_a_b, p.n / sb.n AS confidence_b_a, (p.n / sa.n) / (sb.n / total.n) AS lift
FROM pairs p JOIN single sa ON sa.product_id = p.a JOIN single sb ON sb.product_id = p.b CROSS JOIN total
LEFT JOIN products pa ON pa.product_id = p.a LEFT JOIN products pb ON pb.product_id = p.b
