SELECT * REPLACE (strftime(order_date, '%Y-%m-%d 00:00:00') AS order_date) FROM clean_orders
