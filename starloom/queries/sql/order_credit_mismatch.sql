WITH accounts AS (
  SELECT DISTINCT customer_id, salesman_id FROM (SELECT * FROM customer_lo UNION ALL SELECT * FROM customer_ny)
),
lines AS (
  SELECT o.customer_id, o.salesman_id,
         EXISTS (SELECT 1 FROM accounts a WHERE a.customer_id = o.customer_id AND a.salesman_id = o.salesman_id) AS own
  FROM retail_orders o
  WHERE o.salesman_id IS NOT NULL AND o.customer_id IN (SELECT customer_id FROM accounts)
)
SELECT salesman_id, count(*) AS order_lines, count(*) FILTER (WHERE NOT own) AS mismatched,
       count(*) FILTER (WHERE NOT own) / count(*) AS mismatch_share
FROM lines GROUP BY salesman_id
