SELECT payment_date - CAST(days_in AS INTEGER) AS window_start, payment_method, count(*) AS attempts,
       count(*) FILTER (payment_status IN ('failed', 'cancelled')) AS failures,
       count(*) FILTER (payment_status IN ('failed', 'cancelled')) / count(*) AS failure_rate
FROM (SELECT *, unnest(range(7)) AS days_in FROM (SELECT DISTINCT * FROM raw_payments WHERE payment_date IS NOT NULL))
GROUP BY 1, 2
