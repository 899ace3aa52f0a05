SELECT order_id, customer_id, CAST(order_date AS TIMESTAMP) AS order_date, status, channel, total_amount, currency,
       saved_at AS updated_at
FROM corrected_orders
