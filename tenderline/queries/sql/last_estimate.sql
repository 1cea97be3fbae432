SELECT purchase_id, card_id, date_type, version_no, estimated_date
FROM ({current_rows})
WHERE date_type IN (2, 3) AND estimated_date IS NOT NULL
QUALIFY date_type = max(date_type) OVER (PARTITION BY purchase_id, card_id)
