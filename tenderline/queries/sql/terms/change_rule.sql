-- The rule of a change request, for each row of `request`, which also gives its lead time n.
SELECT purchase_id,
       state = 'stateagreed' AS is_done,
       CASE WHEN state = 'stateagreed' THEN agreed END AS fact,
       CASE
           WHEN state = 'stateinitiation' AND card_version > 1 THEN ({today})
           WHEN state = 'stateinitiation' AND card_version = 1 AND created_date <= ({today}) THEN ({today})
           WHEN state = 'stateonagreement' THEN coalesce(deadline_date, created_date)
           ELSE created_date
       END AS anchor,
       CASE WHEN state = 'stateinitiation' AND card_version >= 1 THEN n END AS lead_days,
       state <> 'stateonagreement' AS keeps_past,
       card_url AS fact_url,
       card_url AS forecast_url
FROM request
