SELECT c.customer_id, c.email, e.email_rows FROM customers c
JOIN (SELECT email, CAST(count(*) AS BIGINT) AS email_rows FROM customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) >= 2) e
  ON c.email = e.email
