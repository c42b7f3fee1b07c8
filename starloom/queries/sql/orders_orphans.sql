SELECT o.*, CASE
    WHEN o.customer_id IS NULL OR o.customer_id NOT IN (SELECT customer_id FROM (SELECT * FROM customer_lo UNION ALL SELECT * FROM customer_ny) WHERE customer_id IS NOT NULL) THEN 'no_customer'
    WHEN o.salesman_id IS NULL OR o.salesman_id NOT IN (SELECT salesman_id FROM (SELECT * FROM salesman_lo UNION ALL SELECT * FROM salesman_ny) WHERE salesman_id IS NOT NULL) THEN 'no_salesman'
  END AS reason
FROM retail_orders o
WHERE o.customer_id IS NULL OR o.customer_id NOT IN (SELECT customer_id FROM (SELECT * FROM customer_lo UNION ALL SELECT * FROM customer_ny) WHERE customer_id IS NOT NULL)
   OR o.salesman_id IS NULL OR o.salesman_id NOT IN (SELECT salesman_id FROM (SELECT * FROM salesman_lo UNION ALL SELECT * FROM salesman_ny) WHERE salesman_id IS NOT NULL)
