WITH balances AS (
    SELECT customer_id, DATE '2025-09-30' - order_date AS age, round(total_amount - coalesce(paid, 0), 2) AS balance
    FROM clean_orders
    LEFT JOIN (
        SELECT order_id, sum(amount) AS paid FROM clean_payments WHERE payment_date <= DATE '2025-09-30' GROUP BY 1
    ) payments USING (order_id)
    WHERE order_date <= DATE '2025-09-30' AND status IS DISTINCT FROM 'cancelled'
)
SELECT customer_id, count(*) AS open_orders,
       round(sum(CASE WHEN age <= 2 THEN balance ELSE 0 END), 2) AS due_0_2,
       round(sum(CASE WHEN age BETWEEN 3 AND 30 THEN balance ELSE 0 END), 2) AS due_3_30,
       round(sum(CASE WHEN age BETWEEN 31 AND 90 THEN balance ELSE 0 END), 2) AS due_31_90,
       round(sum(CASE WHEN age > 90 THEN balance ELSE 0 END), 2) AS due_over_90
FROM balances WHERE balance > 0
GROUP BY customer_id
