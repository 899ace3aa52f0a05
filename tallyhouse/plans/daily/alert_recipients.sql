SELECT coalesce(string_agg(email, ', ' ORDER BY email), '') AS recipient_list, count(email) AS recipient_count
FROM raw_employees
WHERE team = 'Tech Team' AND role = 'Data Engineer'
