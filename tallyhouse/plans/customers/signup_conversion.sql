SELECT CAST(date_trunc('month', signup_date) AS DATE) AS signup_month, region, count(*) AS signups,
       count(*) FILTER (wait < 0) AS ordered_before, count(*) FILTER (wait BETWEEN 0 AND 30) AS within_30_days,
       count(*) FILTER (wait > 30) AS later, count(*) FILTER (wait IS NULL) AS never
FROM (
    SELECT *, (SELECT min(order_date) FROM clean_orders o WHERE o.customer_id = c.customer_id) - signup_date AS wait
    FROM clean_customers c WHERE customer_id IS NOT NULL AND signup_date IS NOT NULL
)
GROUP BY 1, 2
