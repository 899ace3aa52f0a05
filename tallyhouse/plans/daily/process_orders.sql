SELECT * REPLACE (CAST(order_date AS TIMESTAMP) AS order_date) FROM clean_orders
