SELECT * EXCLUDE (line_no) FROM landed_customers
