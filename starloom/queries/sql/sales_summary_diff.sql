WITH m AS (SELECT s.name, s.city, CAST(round(sum(o.purch_amt), 2) AS DECIMAL(10,2)) AS total_purch_amt
FROM (SELECT * FROM customer_lo UNION SELECT * FROM customer_ny) c JOIN retail_orders o ON c.customer_id = o.customer_id
JOIN (SELECT * FROM salesman_lo UNION SELECT * FROM salesman_ny) s ON s.salesman_id = o.salesman_id
GROUP BY s.name, s.city), o AS (SELECT s.name, s.city, sum(coalesce(o.purch_amt, 0)) AS tot_purch_amt
FROM (SELECT * FROM customer_lo UNION ALL SELECT * FROM customer_ny) c LEFT JOIN retail_orders o ON c.customer_id = o.customer_id
LEFT JOIN (SELECT * FROM salesman_lo UNION ALL SELECT * FROM salesman_ny) s ON s.salesman_id = o.salesman_id
GROUP BY s.name, s.city)
SELECT CASE WHEN m.name IS NOT NULL OR m.city IS NOT NULL OR m.total_purch_amt IS NOT NULL THEN m.name ELSE o.name END AS name,
       CASE WHEN m.name IS NOT NULL OR m.city IS NOT NULL OR m.total_purch_amt IS NOT NULL THEN m.city ELSE o.city END AS city,
       m.total_purch_amt AS matched_total, o.tot_purch_amt AS outer_total,
       o.tot_purch_amt - CAST(m.total_purch_amt AS DOUBLE) AS diff
FROM m FULL OUTER JOIN o ON m.name IS NOT DISTINCT FROM o.name AND m.city IS NOT DISTINCT FROM o.city
