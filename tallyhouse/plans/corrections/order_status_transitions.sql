WITH saves AS (
    SELECT * FROM order_updates WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, updated_at ORDER BY customer_id, order_date, status, channel, total_amount) = 1
),
stays AS (
    SELECT * FROM saves WINDOW in_turn AS (PARTITION BY order_id ORDER BY updated_at)
    QUALIFY row_number() OVER in_turn = 1 OR status IS DISTINCT FROM lag(status) OVER in_turn
),
steps AS (
    SELECT order_id, status AS from_status, lead(status) OVER in_turn AS to_status,
           (epoch_us(lead(updated_at) OVER in_turn) - epoch_us(updated_at)) / 3.6e9 AS hours
    FROM stays WINDOW in_turn AS (PARTITION BY order_id ORDER BY updated_at)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders, avg(hours) AS mean_hours
FROM steps WHERE hours IS NOT NULL
GROUP BY from_status, to_status
