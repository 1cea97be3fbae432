SELECT purchase_id, row_number() OVER (PARTITION BY purchase_id ORDER BY step, r.seq)::INT AS seq,
       card_id, date_type, estimated_date, card_url, indication, deviation_days
FROM {run} r
WHERE error IS NULL
