SELECT c.customer_id, c.cust_name, c.city AS cust_city, c.grade, c.salesman_id AS cust_salesman_id,
       o.ord_no, o.purch_amt, o.ord_date, o.salesman_id AS order_salesman_id,
       s.name, s.city AS sales_city, s.commission
FROM (SELECT * FROM customer_lo UNION SELECT * FROM customer_ny) c JOIN retail_orders o ON c.customer_id = o.customer_id
JOIN (SELECT * FROM salesman_lo UNION SELECT * FROM salesman_ny) s ON s.salesman_id = o.salesman_id
