SELECT * FROM salesman_lo UNION ALL SELECT * FROM salesman_ny
