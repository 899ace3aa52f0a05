SELECT customer_id, CAST(min(order_date) AS TIMESTAMP) AS first_order_date
FROM clean_orders
GROUP BY customer_id
HAVING min(order_date) >= DATE '2025-09-23'
