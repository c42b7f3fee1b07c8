SELECT customer_id, count(*) AS versions, count(DISTINCT city) AS cities
FROM (SELECT * FROM customer_lo UNION SELECT * FROM customer_ny) GROUP BY customer_id HAVING count(*) >= 2
