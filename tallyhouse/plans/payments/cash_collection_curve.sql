WITH points AS (
    SELECT o.order_id, order_date, total_amount, days_after,
           coalesce(sum(amount) FILTER (payment_date - order_date <= days_after), 0) AS paid
    FROM (SELECT *, unnest([0, 2, 7, 30, 90]) AS days_after FROM clean_orders) o
    LEFT JOIN clean_payments p ON o.order_id = p.order_id
    WHERE status IS DISTINCT FROM 'cancelled' AND DATE '2025-09-30' - order_date >= days_after
    GROUP BY o.order_id, order_date, total_amount, days_after
)
SELECT *, collected / nullif(due, 0) AS collected_share
FROM (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, days_after, count(*) AS order_count,
           round(sum(total_amount), 2) AS due, round(sum(greatest(least(paid, total_amount), 0)), 2) AS collected
    FROM points GROUP BY order_month, days_after
)
