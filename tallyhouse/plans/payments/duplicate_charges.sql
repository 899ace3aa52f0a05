SELECT payment_id, lag(payment_id) OVER alike AS previous_payment_id, order_id, payment_date, amount, payment_method
FROM clean_payments
WHERE payment_id IS NOT NULL AND order_id IS NOT NULL AND payment_date IS NOT NULL AND amount > 0
WINDOW alike AS (PARTITION BY order_id, amount, payment_method ORDER BY payment_date, payment_id)
QUALIFY payment_date - lag(payment_date) OVER alike <= 1
