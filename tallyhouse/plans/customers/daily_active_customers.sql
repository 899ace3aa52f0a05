WITH active AS (
    SELECT DISTINCT customer_id, order_date + CAST(days_after AS INTEGER) AS day
    FROM (SELECT *, unnest(range(91)) AS days_after FROM (SELECT DISTINCT customer_id, order_date FROM dated_orders))
),
flagged AS (
    SELECT day, lag(day) OVER days AS day_before, lead(day) OVER days AS day_after
    FROM active WINDOW days AS (PARTITION BY customer_id ORDER BY day)
),
per_day AS (
    SELECT day, count(*) AS active, count(*) FILTER (day_before IS NULL) AS first_timers,
           count(*) FILTER (day - day_before > 1) AS returners,
           count(*) FILTER (day_after IS DISTINCT FROM day + 1) AS leavers
    FROM flagged GROUP BY day
)
SELECT status_date, coalesce(t.active, 0) AS active_customers, coalesce(t.first_timers, 0) AS new_customers,
       coalesce(t.returners, 0) AS reactivated, coalesce(y.leavers, 0) AS lapsed
FROM (SELECT DATE '2024-10-01' + CAST(unnest(range(365)) AS INTEGER) AS status_date) calendar
LEFT JOIN per_day t ON t.day = status_date
LEFT JOIN per_day y ON y.day = status_date - 1
