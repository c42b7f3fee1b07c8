WITH s AS (SELECT * FROM salesman_lo UNION SELECT * FROM salesman_ny),
o AS (SELECT salesman_id, sum(purch_amt) AS sales FROM retail_orders GROUP BY salesman_id)
SELECT s.salesman_id, s.name, s.city, s.commission, coalesce(o.sales, 0.0) AS sales,
       round(s.commission * coalesce(o.sales, 0.0), 2) AS commission_amt
FROM s LEFT JOIN o ON s.salesman_id = o.salesman_id
