-- uses: subscription_portfolio
WITH dated AS (
  SELECT product_category AS category, date_trunc('month', start_date)::DATE AS first, date_trunc('month', end_date)::DATE AS last
  FROM subscription_portfolio WHERE start_date IS NOT NULL
), months AS (
  SELECT unnest(generate_series(min(first)::TIMESTAMP, greatest(max(first), max(last))::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month FROM dated
)
SELECT c.category AS product_category, m.month,
       count(*) FILTER (WHERE d.first < m.month AND (d.last IS NULL OR d.last >= m.month)) AS opening,
       count(*) FILTER (WHERE d.first = m.month) AS started, count(*) FILTER (WHERE d.last = m.month) AS ended,
       count(*) FILTER (WHERE d.first <= m.month AND (d.last IS NULL OR d.last > m.month)) AS closing
FROM (SELECT DISTINCT category FROM dated) c CROSS JOIN months m JOIN dated d ON d.category IS NOT DISTINCT FROM c.category
GROUP BY c.category, m.month
