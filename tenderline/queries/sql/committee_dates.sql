SELECT a.purchase_id, c.card_id, e.date_type, e.estimated_date, e.estimated_date IS NULL AS is_missing
FROM {effective_amount} a
JOIN (VALUES (17), (18)) c (card_id) ON true
LEFT JOIN ({last_estimate}) e ON e.purchase_id = a.purchase_id AND e.card_id = c.card_id
WHERE e.estimated_date IS NOT NULL OR a.amount >= 3000000
