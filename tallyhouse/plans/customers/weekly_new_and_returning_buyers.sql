SELECT week_start, count(DISTINCT customer_id) FILTER (is_new) AS new_buyers,
       count(DISTINCT customer_id) FILTER (NOT is_new) AS returning_buyers,
       coalesce(sum(total_amount) FILTER (is_new), 0) AS new_sales,
       coalesce(sum(total_amount) FILTER (NOT is_new), 0) AS returning_sales
FROM (
    SELECT *, CAST(date_trunc('week', order_date) AS DATE) AS week_start,
           date_trunc('week', order_date) <= min(order_date) OVER (PARTITION BY customer_id) AS is_new
    FROM dated_orders
)
GROUP BY week_start
