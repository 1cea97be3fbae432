WITH schedules AS (
    SELECT DISTINCT e.child_id AS purchase_id, s.activity_id AS schedule_id, s.schedule_end
    FROM activity_relation e
    JOIN {activities} s ON s.activity_id = e.parent_id AND s.kind = 'schedule'
)
SELECT p.purchase_id, a.code, s.state_name,
       coalesce(p.placing_method, 0) AS placing_method,
       coalesce(p.contract_type, 0) IN (20, 35, 36, 47) AS is_special,
       count(g.schedule_id) OVER (PARTITION BY p.purchase_id) AS schedule_count,
       g.schedule_id, g.schedule_end
FROM purchase p
JOIN activity a ON a.activity_id = p.purchase_id
JOIN {states} s ON s.activity_id = p.purchase_id
LEFT JOIN schedules g ON g.purchase_id = p.purchase_id
QUALIFY row_number() OVER (
    PARTITION BY p.purchase_id ORDER BY g.schedule_end DESC NULLS LAST, g.schedule_id DESC
) = 1
