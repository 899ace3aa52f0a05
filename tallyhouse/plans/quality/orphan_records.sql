SELECT 'orders' AS table_name, order_id AS record_id, customer_id AS parent_id,
       CASE WHEN customer_id IS NULL THEN 'null_reference' ELSE 'parent_missing' END AS reason
FROM clean_orders o
WHERE NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT table_name, record_id, parent_id,
       CASE WHEN parent_id IS NULL THEN 'null_reference'
            WHEN parent_id IN (SELECT order_id FROM raw_orders) THEN 'parent_filtered'
            ELSE 'parent_missing' END
FROM (
    SELECT 'order_items' AS table_name, order_item_id AS record_id, order_id AS parent_id FROM clean_items
    UNION ALL SELECT 'payments', payment_id, order_id FROM clean_payments
) child
WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.order_id = child.parent_id)
