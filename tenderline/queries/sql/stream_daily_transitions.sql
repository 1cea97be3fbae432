SELECT day AS log_date, owner_code, c.code AS state_code,
       count(*) AS entries,
       count(DISTINCT purchase_id) AS purchases
FROM {purchase_moves} m
JOIN code_list c ON c.list_name = 'state' AND c.code::VARCHAR = m.state
GROUP BY ALL
