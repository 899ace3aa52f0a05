SELECT DISTINCT order_id, order_date, order_date + 2 AS due_date
FROM raw_orders o
WHERE order_id IS NOT NULL AND total_amount > 0 AND order_date <= DATE '2025-09-27'
  AND NOT EXISTS (
      SELECT 1 FROM raw_payments p
      WHERE p.order_id = o.order_id AND p.payment_status NOT IN ('failed', 'cancelled')
        AND p.payment_date <= o.order_date + 2
  )
