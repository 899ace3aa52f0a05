WITH centred AS (
    SELECT category, product_id,
           ln(price_per_unit) - avg(ln(price_per_unit)) OVER product AS x,
           ln(quantity) - avg(ln(quantity)) OVER product AS y,
           min(price_per_unit) OVER product < max(price_per_unit) OVER product AS price_moved
    FROM clean_items WHERE product_id IS NOT NULL AND quantity > 0 AND price_per_unit > 0
    WINDOW product AS (PARTITION BY category, product_id)
)
SELECT category, count(*) AS line_count, count(DISTINCT product_id) AS products,
       CASE WHEN NOT bool_or(price_moved) THEN NULL
            WHEN abs(sum(x * y) / sum(x * x)) < 1e-9 THEN 0
            ELSE sum(x * y) / sum(x * x) END AS elasticity
FROM centred
GROUP BY category
