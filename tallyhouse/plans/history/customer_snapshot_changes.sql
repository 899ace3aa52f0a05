WITH earlier AS (SELECT * FROM clean_customers WHERE customer_id IS NOT NULL),
later AS (
    SELECT * FROM customer_snapshot WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY full_name, email, signup_date, phone, region) = 1
),
cells AS (
    SELECT unnest(['full_name', 'email', 'signup_date', 'phone', 'region']) AS column_name,
           unnest([a.full_name, a.email, CAST(a.signup_date AS VARCHAR), a.phone, a.region]) AS was,
           unnest([b.full_name, b.email, CAST(b.signup_date AS VARCHAR), b.phone, b.region]) AS became,
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals
    FROM earlier a JOIN later b USING (customer_id)
),
changes AS (
    SELECT column_name,
           CASE WHEN was IS NULL THEN 'filled'
                WHEN became IS NULL THEN 'emptied'
                WHEN translate(trim(was, ' '), capitals, lower(capitals))
                     = translate(trim(became, ' '), capitals, lower(capitals)) THEN 'respelled'
                ELSE 'changed' END AS change
    FROM cells WHERE was IS DISTINCT FROM became
    UNION ALL
    SELECT 'customer_id', 'added' FROM later WHERE customer_id NOT IN (SELECT customer_id FROM earlier)
    UNION ALL
    SELECT 'customer_id', 'missing' FROM earlier WHERE customer_id NOT IN (SELECT customer_id FROM later)
)
SELECT column_name, change, count(*) AS customers FROM changes GROUP BY column_name, change
