WITH RECURSIVE children AS (
    SELECT * FROM activity_relation WHERE parent_id IN (SELECT purchase_id FROM purchase)
), follow_ups AS (
    SELECT * FROM children WHERE child_id IN (SELECT purchase_id FROM purchase)
), links (a, b) AS (
    SELECT parent_id, child_id FROM follow_ups
    UNION SELECT child_id, parent_id FROM follow_ups
    UNION SELECT x.purchase_id, y.purchase_id FROM purchase x JOIN purchase y USING (lot_entity_id)
    UNION SELECT x.parent_id, y.parent_id
    FROM children x
    JOIN children y USING (child_id)
    JOIN {activities} r ON r.activity_id = x.child_id AND r.kind = 'request'
), kin (purchase_id, relative_id) AS (
    SELECT purchase_id, purchase_id FROM purchase
    UNION SELECT purchase_id, b FROM kin JOIN links ON a = relative_id
)
SELECT k.purchase_id, min(relative_id) AS family_id, count(*) AS family_size,
       max(execution_date) AS family_end
FROM kin k
JOIN purchase p ON p.purchase_id = k.relative_id
GROUP BY k.purchase_id
