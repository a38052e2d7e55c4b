SELECT activity_id, contact_id, opportunity_id, type, CASE WHEN regexp_full_match(occurred_at, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(occurred_at, 'T', ' ') AS TIMESTAMP) END AS occurred_at FROM activities
