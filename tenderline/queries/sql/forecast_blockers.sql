SELECT owner_code, card_id, error,
       count(*) AS purchases,
       coalesce(sum(amount), 0)::DECIMAL(38, 8) AS total_amount,
       min(purchase_id) AS first_purchase_id,
       rank() OVER (ORDER BY purchases DESC, total_amount DESC)::INT AS blocker_rank
FROM {forecast_status}
JOIN purchase USING (purchase_id)
JOIN {effective_amount} USING (purchase_id)
WHERE status = 'failed'
GROUP BY owner_code, card_id, error
