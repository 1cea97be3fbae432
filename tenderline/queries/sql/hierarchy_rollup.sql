WITH RECURSIVE stage_edges AS (
    SELECT DISTINCT e.* FROM activity_relation e
    JOIN {activities} s ON s.activity_id = e.child_id AND s.kind = 'stage'
), paths AS (
    SELECT purchase_id, child_id AS stage_id, [child_id] AS path
    FROM purchase JOIN stage_edges ON parent_id = purchase_id
    UNION ALL
    SELECT purchase_id, child_id, list_append(path, child_id)
    FROM paths JOIN stage_edges ON parent_id = stage_id
    WHERE NOT list_contains(path, child_id)
), stages AS (
    SELECT purchase_id, stage_id, min(len(path))::INT AS depth FROM paths GROUP BY ALL
), points AS (
    SELECT purchase_id, c.activity_id, c.fact_date, min(depth) AS depth
    FROM stages
    JOIN activity_relation e ON e.parent_id = stage_id
    JOIN {activities} c ON c.activity_id = e.child_id AND c.kind = 'checkpoint' AND c.template_code = 50
    GROUP BY ALL
), payments AS (
    SELECT purchase_id, money_value
    FROM stages JOIN {money} m ON m.activity_id = stage_id AND name = 'financepaid' AND NOT is_deleted
)
SELECT purchase_id, count(*) AS stage_count, max(depth) AS max_depth,
       (SELECT count(*) FROM points c WHERE c.purchase_id = s.purchase_id) AS checkpoint_count,
       (SELECT count(*) FROM points c
        WHERE c.purchase_id = s.purchase_id AND fact_date IS NULL) AS open_count,
       (SELECT count(*) FROM points c
        WHERE c.purchase_id = s.purchase_id AND c.depth > 2) AS hidden_count,
       (SELECT sum(money_value) FROM payments m WHERE m.purchase_id = s.purchase_id) AS paid_total
FROM stages s
GROUP BY purchase_id
