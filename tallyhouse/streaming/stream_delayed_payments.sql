SELECT DISTINCT order_id, order_date, payment_id, payment_date,
       CAST(payment_date - order_date AS INTEGER) AS days_to_pay
FROM raw_orders JOIN raw_payments USING (order_id)
WHERE total_amount > 0 AND payment_status NOT IN ('failed', 'cancelled') AND payment_date - order_date > 2
