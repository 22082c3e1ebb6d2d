SELECT customer_id, full_name, email, city, state, signup_date, segment, age, source_seq
FROM bronze_customers
WHERE customer_id IS NOT NULL AND contains(email, '@') AND age BETWEEN 18 AND 100
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY source_seq DESC) = 1
