SELECT order_id, customer_id, CAST(order_date AS TIMESTAMP) AS order_date,
       CAST(payment_date AS TIMESTAMP) AS payment_date, days_to_pay
FROM late_payments
