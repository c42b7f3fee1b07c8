SELECT CAST(year(ord_date) AS INTEGER) AS year, CAST(month(ord_date) AS INTEGER) AS month,
       count(*) AS orders, sum(purch_amt) AS total_amt, count(DISTINCT customer_id) AS customers
FROM retail_orders GROUP BY 1, 2
