SELECT customer_id, entry_date, round(sum(charge), 2) AS charged, round(sum(credit), 2) AS paid,
       round(sum(sum(charge - credit)) OVER (PARTITION BY customer_id ORDER BY entry_date), 2) AS balance
FROM (
    SELECT customer_id, order_date AS entry_date, total_amount AS charge, 0 AS credit FROM clean_orders
    UNION ALL
    SELECT customer_id, payment_date, 0, coalesce(amount, 0) FROM clean_orders JOIN clean_payments USING (order_id)
)
WHERE customer_id IS NOT NULL AND entry_date IS NOT NULL
GROUP BY customer_id, entry_date
