WITH dated AS (
    SELECT order_id, channel, CAST(date_trunc('month', order_date) AS DATE) AS order_month, total_amount
    FROM clean_orders WHERE order_date IS NOT NULL
),
quartiles AS (
    SELECT channel, order_month, amounts[(len(amounts) + 3) // 4] AS q1, amounts[(3 * len(amounts) + 3) // 4] AS q3
    FROM (SELECT channel, order_month, list(total_amount ORDER BY total_amount) AS amounts FROM dated GROUP BY 1, 2)
)
SELECT d.*, round(q3 + 3 * (q3 - q1), 2) AS upper_fence
FROM dated d JOIN quartiles q ON d.channel IS NOT DISTINCT FROM q.channel AND d.order_month = q.order_month
WHERE total_amount > round(q3 + 3 * (q3 - q1), 2)
