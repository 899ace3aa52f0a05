SELECT order_id, order_month, channel, total_amount, stratum_size,
       stratum_size / ((stratum_size + 99) // 100) AS weight
FROM (
    SELECT *, count(*) OVER (PARTITION BY order_month, channel) AS stratum_size,
           row_number() OVER (PARTITION BY order_month, channel ORDER BY sha256(order_id)) AS place
    FROM (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM clean_orders)
    WHERE order_id IS NOT NULL
)
WHERE place <= (stratum_size + 99) // 100
