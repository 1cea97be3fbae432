SELECT history_id, purchase_id, card_id, estimated_date,
       lag(estimated_date) OVER series AS previous_date,
       deviation_days
FROM forecast_history
WHERE purchase_id IS NOT NULL AND card_id IN (23, 32) AND date_type = 2 AND estimated_date IS NOT NULL
WINDOW series AS (PARTITION BY purchase_id, card_id ORDER BY version_no NULLS FIRST, history_id)
QUALIFY indication = 2 AND lag(indication) OVER series IS DISTINCT FROM 2
