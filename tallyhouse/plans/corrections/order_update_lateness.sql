WITH arrivals AS (
    SELECT DISTINCT *, CAST(floor((epoch_us(received_at) - epoch_us(updated_at)) / 1e6) AS BIGINT) AS lag_seconds
    FROM order_updates WHERE order_id IS NOT NULL AND updated_at IS NOT NULL AND received_at IS NOT NULL
)
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS received_date, count(*) AS updates,
       count(*) FILTER (lag_seconds > 86400) AS over_one_day, count(*) FILTER (overtaken) AS out_of_order,
       max(lag_seconds) AS max_lag_seconds
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM arrivals newer
        WHERE newer.order_id = a.order_id AND newer.updated_at > a.updated_at AND newer.received_at < a.received_at
    ) AS overtaken
    FROM arrivals a
)
GROUP BY 1
