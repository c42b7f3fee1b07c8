SELECT customer_id, CAST(round(sum(purch_amt), 2) AS DECIMAL(10,2)) AS total_amt FROM retail_orders GROUP BY customer_id
