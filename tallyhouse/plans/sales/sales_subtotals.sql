SELECT CAST(grouping(order_month, region, channel) AS INTEGER) AS rolled_up, order_month, region, channel,
       sum(total_amount) AS total_sales, count(*) AS order_count, count(DISTINCT customer_id) AS unique_customers
FROM (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM regional_orders)
GROUP BY CUBE (order_month, region, channel)
HAVING count(*) > 0
