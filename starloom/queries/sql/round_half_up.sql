SELECT customer_id, round(sum(purch_amt), 2) AS total_amt FROM retail_orders GROUP BY customer_id
