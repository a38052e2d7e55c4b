SELECT invoice_id, customer_id, CASE WHEN regexp_full_match(issued_at, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(issued_at, 'T', ' ') AS TIMESTAMP) END AS issued_at, CASE WHEN regexp_full_match(due_at, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(due_at, 'T', ' ') AS TIMESTAMP) END AS due_at, status, currency, total FROM invoices
