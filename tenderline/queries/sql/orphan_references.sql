(WITH referring AS (SELECT purchase_id AS id FROM purchase),
      target AS (SELECT activity_id AS id FROM activity)
 SELECT 'purchase.purchase_id' AS reference, * FROM ({orphan_counts}))
UNION ALL
(WITH referring AS (SELECT parent_id AS id FROM activity_relation),
      target AS (SELECT activity_id AS id FROM activity)
 SELECT 'activity_relation.parent_id' AS reference, * FROM ({orphan_counts}))
UNION ALL
(WITH referring AS (SELECT child_id AS id FROM activity_relation),
      target AS (SELECT activity_id AS id FROM activity)
 SELECT 'activity_relation.child_id' AS reference, * FROM ({orphan_counts}))
UNION ALL
(WITH referring AS (SELECT activity_id AS id FROM activity_record),
      target AS (SELECT activity_id AS id FROM activity)
 SELECT 'activity_record.activity_id' AS reference, * FROM ({orphan_counts}))
UNION ALL
(WITH referring AS (SELECT activity_id AS id FROM activity_log),
      target AS (SELECT activity_id AS id FROM activity)
 SELECT 'activity_log.activity_id' AS reference, * FROM ({orphan_counts}))
UNION ALL
(WITH referring AS (SELECT activity_id AS id FROM financial_value),
      target AS (SELECT activity_id AS id FROM activity)
 SELECT 'financial_value.activity_id' AS reference, * FROM ({orphan_counts}))
UNION ALL
(WITH referring AS (SELECT request_id AS id FROM request_reviewer),
      target AS (SELECT activity_id AS id FROM activity)
 SELECT 'request_reviewer.request_id' AS reference, * FROM ({orphan_counts}))
UNION ALL
(WITH referring AS (SELECT purchase_id AS id FROM forecast_history),
      target AS (SELECT purchase_id AS id FROM purchase)
 SELECT 'forecast_history.purchase_id' AS reference, * FROM ({orphan_counts}))
UNION ALL
(WITH referring AS (SELECT user_id AS id FROM request_reviewer),
      target AS (SELECT user_id AS id FROM user_account)
 SELECT 'request_reviewer.user_id' AS reference, * FROM ({orphan_counts}))
UNION ALL
(WITH referring AS (SELECT lot_entity_id AS id FROM purchase),
      target AS (SELECT lot_entity_id AS id FROM lot_export)
 SELECT 'purchase.lot_entity_id' AS reference, * FROM ({orphan_counts}))
