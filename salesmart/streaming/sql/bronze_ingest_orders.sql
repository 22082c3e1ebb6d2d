SELECT * EXCLUDE (line_no, object) FROM landed_orders
