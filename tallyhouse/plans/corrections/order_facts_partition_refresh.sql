SELECT order_date, order_id, order_item_id, customer_id, full_name AS customer_name, region, product_id, product_name,
       category, quantity, price_per_unit, discount, quantity * price_per_unit - discount AS net_revenue, channel
FROM clean_items JOIN corrected_orders USING (order_id) JOIN clean_customers USING (customer_id)
