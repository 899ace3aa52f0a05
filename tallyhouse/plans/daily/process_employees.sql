SELECT * REPLACE (CAST(start_date AS TIMESTAMP) AS start_date) FROM clean_employees
