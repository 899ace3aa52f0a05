WITH counts AS (
    SELECT 'orders' AS table_name, order_date AS counted_day, count(*) AS n FROM raw_orders GROUP BY order_date
    UNION ALL
    SELECT 'payments', payment_date, count(*) FROM raw_payments GROUP BY payment_date
),
days AS (
    SELECT table_name, DATE '2024-10-01' + CAST(unnest(range(365)) AS INTEGER) AS day
    FROM (SELECT unnest(['orders', 'payments']) AS table_name)
),
compared AS (
    SELECT table_name, day, max(coalesce(n, 0)) FILTER (counted_day = day) AS row_count,
           CAST(median(coalesce(n, 0)) FILTER (counted_day < day) AS BIGINT) AS usual_count
    FROM (SELECT *, day - CAST(unnest(range(0, 36, 7)) AS INTEGER) AS counted_day FROM days)
    LEFT JOIN counts USING (table_name, counted_day)
    GROUP BY table_name, day
)
SELECT *, CASE WHEN usual_count = 0 THEN 'no_history'
               WHEN abs(row_count - usual_count) <= greatest(usual_count / 2, 4 * sqrt(usual_count)) THEN 'usual'
               WHEN row_count < usual_count THEN 'low'
               ELSE 'high' END AS verdict
FROM compared
