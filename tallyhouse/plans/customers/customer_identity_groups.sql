WITH RECURSIVE contacts AS (
    SELECT customer_id, unnest([
        CASE WHEN contains(email, '@')
             THEN translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END,
        nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')
    ]) AS contact
    FROM clean_customers WHERE customer_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there FROM contacts a JOIN contacts b USING (contact)
),
reachable(customer_id, other) AS (
    SELECT customer_id, customer_id FROM contacts
    UNION
    SELECT r.customer_id, l.there FROM reachable r JOIN links l ON l.here = r.other
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY customer_id
