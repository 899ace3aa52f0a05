SELECT * REPLACE (CAST(payment_date AS TIMESTAMP) AS payment_date) FROM clean_payments
