SELECT * REPLACE (CAST(signup_date AS TIMESTAMP) AS signup_date) FROM clean_customers
