SELECT payment_id, invoice_id, amount, CASE WHEN regexp_full_match(paid_at, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(paid_at, 'T', ' ') AS TIMESTAMP) END AS paid_at FROM payments
