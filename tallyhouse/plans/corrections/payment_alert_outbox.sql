SELECT payment_id, order_id, customer_id, email AS recipient, days_to_pay,
       CASE WHEN payment_date <= DATE '2025-09-23' THEN DATE '2025-09-23' ELSE DATE '2025-09-30' END AS queued_on
FROM late_payments JOIN clean_customers USING (customer_id)
WHERE payment_id IS NOT NULL AND payment_date <= DATE '2025-09-30'
