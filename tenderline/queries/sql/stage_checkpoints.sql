WITH stage_edges AS (
    SELECT e.* FROM activity_relation e
    JOIN {activities} s ON s.activity_id = e.child_id AND s.kind = 'stage'
), stages AS (
    SELECT purchase_id, a.child_id AS stage_id, 1 AS depth
    FROM purchase JOIN stage_edges a ON a.parent_id = purchase_id
    UNION ALL
    SELECT purchase_id, b.child_id, 2
    FROM purchase
    JOIN stage_edges a ON a.parent_id = purchase_id
    JOIN stage_edges b ON b.parent_id = a.child_id
)
SELECT purchase_id, stage_id, c.activity_id AS checkpoint_id, depth, c.plan_date, c.fact_date
FROM stages
JOIN activity_relation e ON e.parent_id = stage_id
JOIN {activities} c ON c.activity_id = e.child_id AND c.kind = 'checkpoint' AND c.template_code = 50
