SELECT customer_id, sum(purch_amt) AS total_amt, count(*) AS order_rows FROM retail_orders GROUP BY customer_id
