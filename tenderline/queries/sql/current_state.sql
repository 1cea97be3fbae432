SELECT r.activity_id, r.record_id, r.state_code, c.sys_name AS state_name,
       count(*) OVER (PARTITION BY r.activity_id) AS last_records
FROM activity_record r
JOIN code_list c ON c.list_name = 'state' AND c.code = r.state_code
WHERE r.is_last AND r.activity_id IS NOT NULL
QUALIFY r.record_id = max(r.record_id) OVER (PARTITION BY r.activity_id)
