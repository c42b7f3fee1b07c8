WITH c AS (SELECT * FROM customer_lo UNION SELECT * FROM customer_ny),
s AS (SELECT * FROM salesman_lo UNION SELECT * FROM salesman_ny),
o AS (SELECT s.name, s.city, ord_no, count(*) AS n, sum(purch_amt) AS reported, any_value(purch_amt) AS once
      FROM retail_orders AS r JOIN c ON c.customer_id = r.customer_id JOIN s ON s.salesman_id = r.salesman_id
      GROUP BY s.name, s.city, ord_no)
SELECT name, city, count(*) AS orders, count(*) FILTER (n > 1) AS repeated, sum(reported) AS reported_amt, sum(once) AS once_amt
FROM o GROUP BY name, city
