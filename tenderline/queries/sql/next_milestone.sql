WITH steps AS (
    SELECT purchase_id, seq, card_id, date_type, estimated_date FROM {forecast_timeline}
    WHERE date_type IN (2, 3) AND card_id NOT IN (12, 20)
    UNION ALL BY NAME
    SELECT purchase_id, 1000 AS seq, card_id FROM {forecast_status} WHERE status = 'failed'
), reached AS (
    FROM steps WHERE date_type = 3 AND estimated_date <= ({today})
    QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY seq DESC) = 1
), ahead AS (
    SELECT s.*, count(*) OVER (PARTITION BY purchase_id)::INT AS steps_ahead
    FROM steps s LEFT JOIN reached r USING (purchase_id)
    WHERE s.seq > coalesce(r.seq, 0)
    QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY s.seq) = 1
)
SELECT purchase_id, owner_code, status,
       r.card_id AS reached_card_id,
       r.estimated_date AS reached_on,
       a.card_id AS next_card_id,
       a.estimated_date AS due_on,
       steps_ahead,
       f.card_id AS blocking_card_id,
       error
FROM {forecast_status} f
JOIN purchase USING (purchase_id)
LEFT JOIN reached r USING (purchase_id)
LEFT JOIN ahead a USING (purchase_id)
WHERE steps_ahead > 0 OR status IN ('not_found', 'no_price', 'no_start')
