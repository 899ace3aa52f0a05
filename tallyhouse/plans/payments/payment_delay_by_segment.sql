SELECT region, channel, payment_method, payments, late / payments AS late_share,
       CAST(delays[(payments + 1) // 2] AS INTEGER) AS median_days,
       CAST(delays[(95 * payments + 99) // 100] AS INTEGER) AS p95_days
FROM (
    SELECT region, channel, payment_method, count(*) AS payments, count(*) FILTER (delay > 2) AS late,
           list(delay ORDER BY delay) AS delays
    FROM (SELECT *, payment_date - order_date AS delay FROM paid_orders)
    WHERE delay IS NOT NULL
    GROUP BY region, channel, payment_method
)
