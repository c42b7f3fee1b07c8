SELECT s.name AS sales_name, s.city AS sales_city, round(sum(o.purch_amt), 2) AS total_purchase
FROM (SELECT * FROM customer_lo UNION SELECT * FROM customer_ny) c JOIN retail_orders o ON c.customer_id = o.customer_id
JOIN (SELECT * FROM salesman_lo UNION SELECT * FROM salesman_ny) s ON s.salesman_id = o.salesman_id
GROUP BY s.name, s.city
