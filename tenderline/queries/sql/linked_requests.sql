SELECT DISTINCT p.purchase_id, r.activity_id AS request_id, t.sys_name AS thread_name, s.state_name,
       r.card_version, r.created_at::DATE AS created_date, r.url AS card_url
FROM purchase p
JOIN activity_relation e ON e.parent_id = p.purchase_id
JOIN {activities} r ON r.activity_id = e.child_id AND r.kind = 'request'
JOIN code_list t ON t.list_name = 'thread' AND t.code = r.thread_code AND NOT t.is_deleted
JOIN {states} s ON s.activity_id = r.activity_id
