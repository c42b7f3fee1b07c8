SELECT s.name, s.city, sum(coalesce(o.purch_amt, 0)) AS tot_purch_amt
FROM (SELECT * FROM customer_lo UNION ALL SELECT * FROM customer_ny) c LEFT JOIN retail_orders o ON c.customer_id = o.customer_id
LEFT JOIN (SELECT * FROM salesman_lo UNION ALL SELECT * FROM salesman_ny) s ON s.salesman_id = o.salesman_id
GROUP BY s.name, s.city
