SELECT customer_id, count(order_id) AS total_orders,
       sum(total_amount) AS total_amount_spent, avg(total_amount) AS average_order_value,
       CAST(min(order_date) AS TIMESTAMP) AS first_order_date, CAST(max(order_date) AS TIMESTAMP) AS last_order_date,
       CASE WHEN max(order_date) >= DATE '2025-10-07' - 90 THEN 'active' ELSE 'inactive' END AS active_status
FROM corrected_orders
GROUP BY customer_id
