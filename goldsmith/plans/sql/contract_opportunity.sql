-- uses: crm_opportunity
SELECT actual_rows, expected_rows, null_opportunity_ids, duplicated_opportunity_ids, missing_accounts, missing_stages, negative_amounts, negative_activity_counts, invalid_activity_type_totals, invalid_activity_flags, invalid_won_flags, invalid_lost_flags, invalid_closed_flags, invalid_open_flags, contradictory_open_closed_flags, invalid_dates_still_present, invalid_valid_date_orders, open_opportunities, closed_opportunities, won_opportunities, lost_opportunities, opportunities_without_activities, invalid_close_dates, average_activity_count, actual_rows = expected_rows AND null_opportunity_ids = 0 AND duplicated_opportunity_ids = 0 AND missing_accounts = 0 AND missing_stages = 0 AND negative_amounts = 0 AND negative_activity_counts = 0 AND invalid_activity_type_totals = 0 AND invalid_activity_flags = 0 AND invalid_won_flags = 0 AND invalid_lost_flags = 0 AND invalid_closed_flags = 0 AND invalid_open_flags = 0 AND contradictory_open_closed_flags = 0 AND invalid_dates_still_present = 0 AND invalid_valid_date_orders = 0 AS is_valid FROM (SELECT CAST(count(*) AS BIGINT) AS actual_rows, (SELECT CAST(count(*) AS BIGINT) FROM opportunities) AS expected_rows, CAST(count(*) FILTER (WHERE opportunity_id IS NULL) AS BIGINT) AS null_opportunity_ids, CAST(count(*) - count(DISTINCT opportunity_id) - CASE WHEN count(*) > count(opportunity_id) THEN 1 ELSE 0 END AS BIGINT) AS duplicated_opportunity_ids, CAST(count(*) FILTER (WHERE coalesce(account_id IS NULL, false)) AS BIGINT) AS missing_accounts, CAST(count(*) FILTER (WHERE coalesce(stage IS NULL, false)) AS BIGINT) AS missing_stages, CAST(count(*) FILTER (WHERE coalesce(amount < 0, false)) AS BIGINT) AS negative_amounts, CAST(count(*) FILTER (WHERE coalesce(coalesce(activity_count < 0, false) OR coalesce(call_activity_count < 0, false) OR coalesce(demo_activity_count < 0, false) OR coalesce(email_activity_count < 0, false) OR coalesce(meeting_activity_count < 0, false) OR coalesce(note_activity_count < 0, false), false)) AS BIGINT) AS negative_activity_counts, CAST(count(*) FILTER (WHERE coalesce((call_activity_count + demo_activity_count + email_activity_count + meeting_activity_count + note_activity_count) IS DISTINCT FROM activity_count, false)) AS BIGINT) AS invalid_activity_type_totals, CAST(count(*) FILTER (WHERE coalesce(has_activities IS DISTINCT FROM (activity_count > 0), false)) AS BIGINT) AS invalid_activity_flags, CAST(count(*) FILTER (WHERE coalesce(is_won IS DISTINCT FROM coalesce(stage = 'won', false), false)) AS BIGINT) AS invalid_won_flags, CAST(count(*) FILTER (WHERE coalesce(is_lost IS DISTINCT FROM coalesce(stage = 'lost', false), false)) AS BIGINT) AS invalid_lost_flags, CAST(count(*) FILTER (WHERE coalesce(is_closed IS DISTINCT FROM (coalesce(stage = 'won', false) OR coalesce(stage = 'lost', false)), false)) AS BIGINT) AS invalid_closed_flags, CAST(count(*) FILTER (WHERE coalesce(is_open IS DISTINCT FROM (NOT (coalesce(stage = 'won', false) OR coalesce(stage = 'lost', false))), false)) AS BIGINT) AS invalid_open_flags, CAST(count(*) FILTER (WHERE coalesce(is_open AND is_closed, false)) AS BIGINT) AS contradictory_open_closed_flags, CAST(count(*) FILTER (WHERE coalesce(invalid_close_date_flag AND close_date IS NOT NULL, false)) AS BIGINT) AS invalid_dates_still_present, CAST(count(*) FILTER (WHERE coalesce(close_date < created_at, false)) AS BIGINT) AS invalid_valid_date_orders, CAST(count(*) FILTER (WHERE is_open) AS BIGINT) AS open_opportunities, CAST(count(*) FILTER (WHERE is_closed) AS BIGINT) AS closed_opportunities, CAST(count(*) FILTER (WHERE is_won) AS BIGINT) AS won_opportunities, CAST(count(*) FILTER (WHERE is_lost) AS BIGINT) AS lost_opportunities, CAST(count(*) FILTER (WHERE NOT has_activities) AS BIGINT) AS opportunities_without_activities, CAST(count(*) FILTER (WHERE invalid_close_date_flag) AS BIGINT) AS invalid_close_dates, (round_even(CAST(avg(activity_count) AS DOUBLE) * 100, 0) / 100 + 0.0) AS average_activity_count FROM crm_opportunity)
