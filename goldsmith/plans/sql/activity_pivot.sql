-- uses: silver_activities
SELECT opportunity_id, CAST(count(*) AS BIGINT) AS activity_count, CAST(sum(is_call) AS BIGINT) AS call_activity_count, CAST(sum(is_demo) AS BIGINT) AS demo_activity_count, CAST(sum(is_email) AS BIGINT) AS email_activity_count, CAST(sum(is_meeting) AS BIGINT) AS meeting_activity_count, CAST(sum(is_note) AS BIGINT) AS note_activity_count,
       min(f) AS first_activity_at, max(l) AS last_activity_at
FROM (
  SELECT opportunity_id, activity_id, max(CASE WHEN type = 'call' THEN 1 ELSE 0 END) AS is_call, max(CASE WHEN type = 'demo' THEN 1 ELSE 0 END) AS is_demo, max(CASE WHEN type = 'email' THEN 1 ELSE 0 END) AS is_email, max(CASE WHEN type = 'meeting' THEN 1 ELSE 0 END) AS is_meeting, max(CASE WHEN type = 'note' THEN 1 ELSE 0 END) AS is_note, min(occurred_at) AS f, max(occurred_at) AS l
  FROM silver_activities WHERE opportunity_id IS NOT NULL GROUP BY opportunity_id, activity_id
) GROUP BY opportunity_id
