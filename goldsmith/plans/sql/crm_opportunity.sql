-- uses: silver_opportunities, activity_pivot
SELECT o.opportunity_id, o.name AS opportunity_name, o.account_id, o.stage, (round_even(CAST(o.amount AS DOUBLE) * 100, 0) / 100 + 0.0) AS amount,
       o.created_at, o.close_date, CAST(coalesce(a.activity_count, 0) AS BIGINT) AS activity_count, CAST(coalesce(a.call_activity_count, 0) AS BIGINT) AS call_activity_count, CAST(coalesce(a.demo_activity_count, 0) AS BIGINT) AS demo_activity_count, CAST(coalesce(a.email_activity_count, 0) AS BIGINT) AS email_activity_count, CAST(coalesce(a.meeting_activity_count, 0) AS BIGINT) AS meeting_activity_count, CAST(coalesce(a.note_activity_count, 0) AS BIGINT) AS note_activity_count,
       a.first_activity_at, a.last_activity_at, coalesce(a.activity_count, 0) > 0 AS has_activities,
       NOT (coalesce(o.stage = 'won', false) OR coalesce(o.stage = 'lost', false)) AS is_open,
       coalesce(o.stage = 'won', false) OR coalesce(o.stage = 'lost', false) AS is_closed,
       coalesce(o.stage = 'won', false) AS is_won, coalesce(o.stage = 'lost', false) AS is_lost,
       NOT coalesce(o.close_date_quality_valid, false) AS invalid_close_date_flag
FROM silver_opportunities o LEFT JOIN activity_pivot a ON o.opportunity_id = a.opportunity_id
