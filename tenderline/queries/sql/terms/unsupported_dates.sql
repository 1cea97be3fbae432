-- The stored dates that a run does not bear out, whether or not a card is counted from them.
SELECT purchase_id, card_id, e.date_type,
       e.estimated_date AS stored_date,
       t.estimated_date AS forecast_date,
       if(t.date_type IS NULL, 'no_longer_applies', 'lost_its_evidence') AS reason
FROM ({last_estimate}) e
LEFT JOIN (FROM {forecast_timeline} WHERE date_type IN (2, 3)) t USING (purchase_id, card_id)
WHERE purchase_id IN (SELECT purchase_id FROM {eligibility} WHERE status = 'eligible')
  AND card_id BETWEEN 1 AND 32
  AND card_id NOT IN (5, 13, 17, 18, 21, 24, 25, 28, 31)
  AND (t.date_type IS NULL OR (e.date_type = 3 AND t.date_type = 2))
