WITH day_prices AS (
    SELECT product_id, order_date, price_per_unit FROM facts
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND price_per_unit > 0
    GROUP BY product_id, order_date, price_per_unit
    QUALIFY row_number() OVER (PARTITION BY product_id, order_date ORDER BY count(*) DESC, price_per_unit) = 1
),
price_changes AS (
    SELECT * FROM day_prices
    QUALIFY price_per_unit IS DISTINCT FROM lag(price_per_unit) OVER (PARTITION BY product_id ORDER BY order_date)
)
SELECT product_id, price_per_unit, order_date AS effective_from, lead(order_date) OVER changes AS effective_to,
       lead(order_date) OVER changes IS NULL AS is_current
FROM price_changes
WINDOW changes AS (PARTITION BY product_id ORDER BY order_date)
