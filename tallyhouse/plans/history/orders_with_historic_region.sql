SELECT order_id, o.customer_id, order_date, total_amount, s.region AS region_at_order,
       s.saved_at IS NOT NULL AS has_version
FROM clean_orders o
LEFT JOIN customer_saves s ON s.customer_id = o.customer_id AND CAST(s.saved_at AS DATE) <= o.order_date
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY s.saved_at DESC) = 1
