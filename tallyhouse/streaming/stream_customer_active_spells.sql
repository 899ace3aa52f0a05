WITH days AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM raw_orders WHERE total_amount > 0)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT customer_id, min(order_date) AS spell_start, max(order_date) AS spell_end, count(*) AS order_days
FROM (SELECT *, count(*) FILTER (gap > 90) OVER (PARTITION BY customer_id ORDER BY order_date) AS breaks FROM days)
GROUP BY customer_id, breaks
