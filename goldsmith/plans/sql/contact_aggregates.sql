SELECT opportunity_id, CAST(count(DISTINCT contact_id) AS BIGINT) AS contact_count, count(contact_id) > 0 AS has_contacts
FROM opportunity_contacts GROUP BY opportunity_id
