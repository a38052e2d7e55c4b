-- uses: invoice_financial
SELECT currency, CASE WHEN days IS NULL THEN 'no_due_date' WHEN days <= 0 THEN 'not_due' WHEN days <= 30 THEN '1-30'
                      WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90' ELSE 'over_90' END AS age_band,
       CAST(count(*) AS BIGINT) AS invoices, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       round_even(CAST(sum(CAST(outstanding_amount AS DECIMAL(28,6))) AS DOUBLE) * 100, 0) / 100 + 0.0 AS outstanding_amount
FROM (SELECT *, date_diff('day', CAST(due_at AS DATE), DATE '2025-12-31') AS days FROM invoice_financial
      WHERE is_outstanding AND currency IS NOT NULL)
GROUP BY ALL
