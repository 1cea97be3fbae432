SELECT purchase_id, card_id, date_type,
       CASE
           WHEN card_id = 23 THEN limit_date
           WHEN date_type = 2 AND contract_end_date IS NOT NULL THEN contract_end_date
           ELSE execution_date
       END AS plan_date,
       estimated_date,
       if(estimated_date > plan_date, 2, 3) AS indication,
       abs(estimated_date - plan_date)::INT AS deviation_days
FROM purchase
JOIN ({last_estimate}) e USING (purchase_id)
WHERE card_id IN (23, 32) AND plan_date IS NOT NULL
