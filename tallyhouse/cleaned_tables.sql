-- Common tables for the cross-check statements. DuckDB sorts nulls last and text bytewise by default.
WITH clean_customers AS (
    SELECT * FROM raw_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY full_name, email, signup_date, phone, region) = 1
),
clean_employees AS (
    SELECT * FROM raw_employees
    QUALIFY row_number() OVER (
        PARTITION BY employee_id ORDER BY full_name, email, role, team, contact_number, start_date) = 1
),
clean_items AS (
    SELECT * FROM raw_order_items
    QUALIFY row_number() OVER (
        PARTITION BY order_item_id
        ORDER BY order_id, product_id, product_name, category, quantity, price_per_unit, discount) = 1
),
surviving_orders AS (
    SELECT * FROM raw_orders
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY customer_id, order_date, status, channel, total_amount, currency) = 1
),
surviving_payments AS (
    SELECT * FROM raw_payments
    QUALIFY row_number() OVER (
        PARTITION BY payment_id ORDER BY order_id, payment_date, amount, payment_method, payment_status) = 1
),
clean_orders AS (SELECT * FROM surviving_orders WHERE total_amount > 0),
clean_payments AS (SELECT * FROM surviving_payments WHERE payment_status NOT IN ('failed', 'cancelled')),
dated_orders AS (SELECT * FROM clean_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
regional_orders AS (SELECT o.*, c.region FROM clean_orders o JOIN clean_customers c USING (customer_id)),
facts AS (
    SELECT o.order_date, order_id, i.order_item_id, customer_id, c.full_name AS customer_name, c.region,
           i.product_id, i.product_name, i.category, i.quantity, i.price_per_unit, i.discount,
           i.quantity * i.price_per_unit - i.discount AS net_revenue, o.channel
    FROM clean_items i JOIN clean_orders o USING (order_id) JOIN clean_customers c USING (customer_id)
),
late_payments AS (
    SELECT o.*, p.payment_id, p.payment_date, CAST(p.payment_date - o.order_date AS INTEGER) AS days_to_pay
    FROM clean_orders o JOIN clean_payments p USING (order_id)
    WHERE p.payment_date - o.order_date > 2
),
paid_orders AS (
    SELECT o.*, p.payment_method, p.payment_date FROM regional_orders o JOIN clean_payments p USING (order_id)
),
daily_sales AS (
    SELECT * FROM (
        SELECT order_date, region, channel, sum(total_amount) AS total_sales,
               count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS unique_customers
        FROM paid_orders GROUP BY order_date, region, channel
    ) totals JOIN (
        SELECT order_date, region, channel, payment_method AS most_used_payment_method
        FROM paid_orders GROUP BY order_date, region, channel, payment_method
        QUALIFY rank() OVER (PARTITION BY order_date, region, channel ORDER BY count(*) DESC) = 1
    ) methods USING (order_date, region, channel)
),
customer_saves AS (
    SELECT customer_id, full_name, email, signup_date, phone, region, changed_at AT TIME ZONE 'UTC' AS saved_at
    FROM customer_updates WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, changed_at ORDER BY full_name, email, signup_date, phone, region) = 1
),
customer_versions AS (
    SELECT customer_id, full_name, email, CAST(signup_date AS TIMESTAMP) AS signup_date, phone, region,
           saved_at AS effective_from, lead(saved_at) OVER versions AS effective_to,
           lead(saved_at) OVER versions IS NULL AS is_current
    FROM (
        SELECT * FROM customer_saves
        WINDOW saves AS (PARTITION BY customer_id ORDER BY saved_at)
        QUALIFY row_number() OVER saves = 1
            OR full_name IS DISTINCT FROM lag(full_name) OVER saves
            OR email IS DISTINCT FROM lag(email) OVER saves
            OR signup_date IS DISTINCT FROM lag(signup_date) OVER saves
            OR phone IS DISTINCT FROM lag(phone) OVER saves
            OR region IS DISTINCT FROM lag(region) OVER saves
    )
    WINDOW versions AS (PARTITION BY customer_id ORDER BY saved_at)
),
latest_order_updates AS (
    SELECT order_id, customer_id, order_date, status, channel, total_amount, currency,
           updated_at AT TIME ZONE 'UTC' AS saved_at
    FROM order_updates WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_at DESC NULLS LAST, customer_id, order_date, status, channel, total_amount, currency) = 1
),
corrected_orders AS (
    SELECT * FROM latest_order_updates WHERE total_amount > 0
    UNION ALL
    SELECT o.*, NULL FROM clean_orders o
    WHERE NOT EXISTS (SELECT 1 FROM latest_order_updates u WHERE u.order_id = o.order_id)
),
split_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    ) AS fields
    FROM landing_lines
),
file_headers AS (SELECT file_name, fields AS names FROM split_lines WHERE line_no = 1),
data_lines AS (SELECT * FROM split_lines WHERE line_no > 1 AND trim(line_text, ' ') <> '')
