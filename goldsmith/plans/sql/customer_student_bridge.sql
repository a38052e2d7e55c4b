SELECT customer_id, external_ref AS student_id FROM customers WHERE external_ref IS NOT NULL
