WITH snapshot AS (
    SELECT * FROM customer_snapshot
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY full_name, email, signup_date, phone, region) = 1
),
versions AS (
    SELECT *, TIMESTAMP '2025-09-30' AS effective_from FROM clean_customers
    UNION ALL
    SELECT *, TIMESTAMP '2025-10-31' FROM (SELECT * FROM snapshot EXCEPT SELECT * FROM clean_customers)
)
SELECT * REPLACE (CAST(signup_date AS TIMESTAMP) AS signup_date),
       lead(effective_from) OVER by_customer AS effective_to,
       lead(effective_from) OVER by_customer IS NULL AS is_current
FROM versions
WHERE customer_id IS NOT NULL
WINDOW by_customer AS (PARTITION BY customer_id ORDER BY effective_from)
