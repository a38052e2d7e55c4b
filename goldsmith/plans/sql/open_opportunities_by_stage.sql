-- uses: crm_opportunity
SELECT stage, has_activities, CAST(count(*) AS BIGINT) AS opportunities, (round_even(CAST(CAST(coalesce(sum(CAST(amount AS DECIMAL(28,6))), 0) AS DOUBLE) AS DOUBLE) * 100, 0) / 100 + 0.0) AS total_amount, avg(amount) AS average_amount
FROM crm_opportunity WHERE is_open GROUP BY stage, has_activities
