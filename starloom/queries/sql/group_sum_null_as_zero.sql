SELECT salesman_id, sum(coalesce(purch_amt, 0)) AS total_amt FROM retail_orders GROUP BY salesman_id
