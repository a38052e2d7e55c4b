SELECT student_id, first_name, last_name, email, CASE WHEN regexp_full_match(birth_date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(birth_date, 'T', ' ') AS TIMESTAMP) END AS birth_date, CASE WHEN regexp_full_match(enrolled_at, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(enrolled_at, 'T', ' ') AS TIMESTAMP) END AS enrolled_at, country FROM students
