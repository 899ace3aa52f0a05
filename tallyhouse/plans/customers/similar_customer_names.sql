WITH named AS (
    SELECT customer_id, region,
           translate(trim(full_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM clean_customers WHERE trim(full_name, ' ') <> ''
),
shortened AS (
    SELECT customer_id, region, name, cut, substr(name, 1, cut) || substr(name, cut + 2) AS rest
    FROM (SELECT *, unnest(range(length(name))) AS cut FROM named)
),
matches AS (
    SELECT a.customer_id AS one, b.customer_id AS other, region, a.name <> b.name AS differs
    FROM shortened a JOIN shortened b USING (region, cut, rest)
    UNION ALL
    SELECT a.customer_id, b.customer_id, a.region, true
    FROM shortened a JOIN named b ON b.region = a.region AND b.name = a.rest
)
SELECT DISTINCT least(one, other) AS customer_a, greatest(one, other) AS customer_b, region,
       CAST(differs AS INTEGER) AS distance
FROM matches WHERE one <> other
