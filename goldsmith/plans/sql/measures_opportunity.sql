-- uses: crm_opportunity
SELECT CAST(count(*) FILTER (WHERE is_open) AS BIGINT) AS open_opportunities, CAST(count(*) FILTER (WHERE is_closed) AS BIGINT) AS closed_opportunities,
       CAST(count(*) FILTER (WHERE is_won) AS BIGINT) AS won_opportunities, CAST(count(*) FILTER (WHERE is_lost) AS BIGINT) AS lost_opportunities,
       coalesce(CAST(count(*) FILTER (WHERE is_won) AS DOUBLE) / nullif(count(*) FILTER (WHERE is_closed), 0), 0.0) AS closed_win_rate,
       coalesce(avg(activity_count), 0.0) AS average_activities_per_opportunity,
       CAST(count(*) FILTER (WHERE NOT has_activities) AS BIGINT) AS opportunities_without_activities, CAST(count(*) FILTER (WHERE invalid_close_date_flag) AS BIGINT) AS invalid_opportunity_dates
FROM crm_opportunity
