SELECT grade_id, enrollment_id, score, weight, CASE WHEN regexp_full_match(graded_at, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(replace(graded_at, 'T', ' ') AS TIMESTAMP) END AS graded_at FROM grades
