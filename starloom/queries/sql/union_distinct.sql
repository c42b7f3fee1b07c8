SELECT * FROM customer_lo UNION SELECT * FROM customer_ny
