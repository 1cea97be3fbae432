-- The purchases with their amount, their kind, and a map from card to last estimate.
SELECT p.*, a.amount, e.est,
       coalesce(p.contract_type, 0) IN (20, 35, 36, 47) AS is_special,
       coalesce(p.placing_method, 0) = 7 AS is_single
FROM purchase p
JOIN {effective_amount} a USING (purchase_id)
LEFT JOIN (
    SELECT purchase_id, map_from_entries(list((card_id, estimated_date))) AS est
    FROM ({last_estimate})
    GROUP BY purchase_id
) e USING (purchase_id)
