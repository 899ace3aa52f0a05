SELECT order_date, region, channel, sum(total_amount) AS total_sales, count(*) AS order_count,
       count(DISTINCT customer_id) AS unique_customers
FROM regional_orders WHERE order_date IS NOT NULL
GROUP BY order_date, region, channel
