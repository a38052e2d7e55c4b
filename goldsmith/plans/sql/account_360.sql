-- uses: crm_opportunity
SELECT o.account_id, count(*) AS opportunities, count_if(is_open) AS open_opportunities, count_if(is_won) AS won_opportunities,
       count_if(is_lost) AS lost_opportunities,
       CASE WHEN count_if(is_closed) = 0 THEN 0.0 ELSE CAST(count_if(is_won) AS DOUBLE) / count_if(is_closed) END AS win_rate,
       round_even(CAST(coalesce(sum(CAST(amount AS DECIMAL(28,6))) FILTER (WHERE is_open), 0) AS DOUBLE) * 100, 0) / 100 + 0.0 AS open_amount,
       round_even(CAST(coalesce(sum(CAST(amount AS DECIMAL(28,6))) FILTER (WHERE is_won), 0) AS DOUBLE) * 100, 0) / 100 + 0.0 AS won_amount,
       (SELECT count(DISTINCT c.contact_id) FROM opportunity_contacts c JOIN crm_opportunity x USING (opportunity_id)
        WHERE x.account_id = o.account_id) AS contact_count,
       CAST(sum(activity_count) AS BIGINT) AS activity_count, max(last_activity_at) AS last_activity_at
FROM crm_opportunity o WHERE o.account_id IS NOT NULL GROUP BY o.account_id
