SELECT c.customer_id, count(o.customer_id) AS orders, sum(o.purch_amt) AS total_amt,
       min(o.ord_date) AS first_order, max(o.ord_date) AS last_order
FROM (SELECT DISTINCT customer_id FROM (SELECT * FROM customer_lo UNION ALL SELECT * FROM customer_ny)) c LEFT JOIN retail_orders o ON c.customer_id = o.customer_id
GROUP BY c.customer_id
