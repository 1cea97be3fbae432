SELECT purchase_id,
       count(DISTINCT checkpoint_id) AS checkpoint_count,
       count(DISTINCT checkpoint_id) FILTER (fact_date IS NULL) AS open_count,
       checkpoint_count > 0 AND open_count = 0 AS is_complete,
       max(fact_date) AS last_fact_date,
       max(plan_date) AS last_plan_date
FROM purchase
LEFT JOIN {stage_checkpoints} c USING (purchase_id)
GROUP BY purchase_id
