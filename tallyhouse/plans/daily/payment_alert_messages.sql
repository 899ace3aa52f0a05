SELECT payment_id, order_id, customer_id, email AS recipient, full_name AS customer_name,
       CAST(l.order_date AS VARCHAR) AS order_date, days_to_pay, total_amount,
       coalesce(l.currency, 'USD') AS currency,
       'Late payment for order ' || order_id AS subject,
       concat('Dear ', coalesce(full_name, 'customer'), ',', chr(10), chr(10),
              'A payment for your order ', order_id, ' of ', l.order_date, ', worth ', printf('%.2f', total_amount),
              ' ', coalesce(l.currency, 'USD'), ', was made ', days_to_pay, ' days after the order.', chr(10),
              'Payments are due within 2 days. Please get in touch if something kept you from paying sooner.',
              chr(10)) AS body
FROM late_payments l JOIN clean_customers USING (customer_id)
