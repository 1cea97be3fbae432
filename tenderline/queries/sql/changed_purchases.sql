WITH RECURSIVE below (purchase_id, activity_id, depth) AS (
    SELECT purchase_id, purchase_id, 0 FROM purchase
    UNION
    SELECT purchase_id, child_id, depth + 1
    FROM below JOIN activity_relation ON parent_id = activity_id
    WHERE depth < 3
), changes (purchase_id, source, changed_at) AS (
    SELECT purchase_id, 'log', logged_at FROM below JOIN activity_log USING (activity_id)
    UNION ALL
    SELECT purchase_id, 'money', changed_at FROM purchase JOIN financial_value ON activity_id = purchase_id
    UNION ALL
    SELECT purchase_id, 'review', approved_at
    FROM below JOIN request_reviewer ON request_id = activity_id AND depth = 1
    UNION ALL
    SELECT purchase_id, 'lot', created_at FROM purchase JOIN lot_export USING (lot_entity_id)
)
SELECT purchase_id,
       bool_or(source = 'log') AS by_log,
       bool_or(source = 'money') AS by_money,
       bool_or(source = 'review') AS by_review,
       bool_or(source = 'lot') AS by_lot,
       max(changed_at) AS last_change_at
FROM changes
WHERE changed_at >= TIMESTAMP '2021-05-14'
GROUP BY purchase_id
