SELECT ord_no, coalesce(purch_amt, 0.0) AS amt FROM retail_orders
