WITH running AS (
    SELECT *, round(sum(amount) OVER (PARTITION BY order_id ORDER BY payment_date), 2) AS so_far FROM clean_payments
),
totals AS (
    SELECT o.order_id, total_amount, count(p.order_id) AS payment_count,
           round(coalesce(sum(amount), 0), 2) AS paid_amount,
           round(total_amount - round(coalesce(sum(amount), 0), 2), 2) AS balance,
           min(payment_date) FILTER (so_far >= round(total_amount, 2)) AS settled_on
    FROM clean_orders o LEFT JOIN running p ON p.order_id = o.order_id
    GROUP BY o.order_id, total_amount
)
SELECT order_id, total_amount, payment_count, paid_amount, balance,
       CASE WHEN payment_count = 0 THEN 'unpaid' WHEN balance > 0 THEN 'underpaid'
            WHEN balance = 0 THEN 'paid' ELSE 'overpaid' END AS payment_state,
       settled_on
FROM totals
