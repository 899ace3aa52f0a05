SELECT facts.*, round(coalesce(paid, 0), 2) AS paid_amount, coalesce(payments, 0) AS payment_count, last_payment_date
FROM facts
LEFT JOIN (
    SELECT order_id, sum(amount) AS paid, count(*) AS payments, max(payment_date) AS last_payment_date
    FROM clean_payments GROUP BY order_id
) totals USING (order_id)
