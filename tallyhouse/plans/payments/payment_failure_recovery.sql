SELECT CAST(date_trunc('month', payment_date) AS DATE) AS payment_month, payment_method, count(*) AS attempts,
       count(*) FILTER (failed) AS failures, count(*) FILTER (failed AND paid_later) AS recovered,
       count(*) FILTER (failed) / count(*) AS failure_rate,
       count(*) FILTER (failed AND paid_later) / nullif(count(*) FILTER (failed), 0) AS recovery_rate
FROM (
    SELECT *, payment_status IN ('failed', 'cancelled') AS failed, EXISTS (
        SELECT 1 FROM clean_payments s WHERE s.order_id = p.order_id AND s.payment_date >= p.payment_date
    ) AS paid_later
    FROM surviving_payments p WHERE payment_date IS NOT NULL
)
GROUP BY 1, 2
