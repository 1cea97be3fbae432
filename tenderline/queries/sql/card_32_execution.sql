WITH contracts AS (
    SELECT *,
           (SELECT url || '?view=ContractCalendarPlanView' FROM {activities}
            WHERE activity_id = p.purchase_id) AS plan_url,
           NOT is_complete AND contract_end_date IS NOT NULL AS is_revised,
           if(is_revised, contract_end_date, execution_date) AS last_plan
    FROM ({purchases}) p
    JOIN {checkpoint_completion} c USING (purchase_id)
    WHERE placing_method IN (2, 14, 7)
), planned AS (FROM contracts WHERE execution_date IS NOT NULL),
rule AS (
    SELECT purchase_id, if(is_complete, last_fact_date, NULL) AS fact, true AS keeps_past,
           CASE
               WHEN is_revised THEN last_plan_date
               WHEN calendar_code <> 1 THEN est[30] + duration_days
               WHEN calendar_code = 1 AND duration_days IS NOT NULL THEN est[30]
           END AS anchor,
           if(NOT is_revised AND calendar_code = 1, duration_days, NULL) AS lead_days
    FROM planned
)
SELECT purchase_id, 2 + is_revised::INT AS seq, date_type, estimated_date, card_url,
       3 - (estimated_date > last_plan)::INT AS indication,
       abs(estimated_date - last_plan)::INT AS deviation_days,
       if(date_type IS NULL AND NOT is_revised AND calendar_code IS NULL,
          'missing_calendar_id', o.error) AS error
FROM ({outcome}) o
JOIN planned USING (purchase_id)
UNION ALL
SELECT purchase_id, 1, 1, execution_date, plan_url, NULL, NULL, NULL FROM planned
UNION ALL
SELECT purchase_id, 2, 1, contract_end_date, plan_url, NULL, NULL, NULL FROM planned WHERE is_revised
UNION ALL
SELECT purchase_id, 1, NULL, NULL, NULL, NULL, NULL, 'missing_plan'
FROM contracts WHERE execution_date IS NULL
