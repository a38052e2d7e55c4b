SELECT customer_id, external_ref, first_name, last_name, email, country, CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(created_at, 'T', ' ') AS TIMESTAMP) END AS created_at, segment FROM customers
