-- The folded state name of every record that claims to be an activity's last.
SELECT r.activity_id, c.name AS state
FROM activity_record r
JOIN {codes} c ON c.list_name = 'state' AND c.code = r.state_code
WHERE r.is_last
