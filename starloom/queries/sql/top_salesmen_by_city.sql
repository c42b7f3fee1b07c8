WITH m AS (SELECT s.name, s.city, CAST(round(sum(o.purch_amt), 2) AS DECIMAL(10,2)) AS total_purch_amt
FROM (SELECT * FROM customer_lo UNION SELECT * FROM customer_ny) c JOIN retail_orders o ON c.customer_id = o.customer_id
JOIN (SELECT * FROM salesman_lo UNION SELECT * FROM salesman_ny) s ON s.salesman_id = o.salesman_id
GROUP BY s.name, s.city),
r AS (SELECT city, name, total_purch_amt,
             CAST(rank() OVER (PARTITION BY city ORDER BY total_purch_amt DESC) AS INTEGER) AS rank
      FROM m WHERE total_purch_amt IS NOT NULL)
SELECT * FROM r WHERE rank <= 3
