WITH approvals (purchase_id, card_id, date_type, estimated_date) AS (
    SELECT purchase_id, 2, date_type, estimated_date FROM ({card_02_back_office})
    UNION ALL SELECT purchase_id, 3, date_type, estimated_date FROM ({card_03_specification})
    UNION ALL SELECT purchase_id, 4, date_type, estimated_date FROM ({card_04_classifier_check})
    UNION ALL SELECT purchase_id, 6, date_type, estimated_date FROM ({card_06_price_approval})
    UNION ALL SELECT purchase_id, 7, date_type, estimated_date FROM ({card_07_documents})
    UNION ALL SELECT purchase_id, 8, date_type, estimated_date FROM ({card_08_budget_group})
    UNION ALL SELECT purchase_id, 9, date_type, estimated_date FROM ({card_09_management})
    UNION ALL SELECT purchase_id, 10, date_type, estimated_date FROM ({card_10_schedule_inclusion})
    UNION ALL SELECT purchase_id, 16, date_type, estimated_date FROM ({card_16_examination})
    UNION ALL SELECT purchase_id, 19, date_type, estimated_date FROM ({card_19_mayor})
    UNION ALL SELECT purchase_id, 29, date_type, estimated_date FROM ({card_29_draft_contract})
), compared AS (
    SELECT purchase_id, card_id,
           if(card_id = 29, finish_date, least(publishing_date, finish_date)) AS committed_date,
           if(date_type = 3, estimated_date, NULL) AS approved_date
    FROM approvals JOIN purchase USING (purchase_id)
)
SELECT purchase_id, card_id, if(approved_date IS NULL, 'missing', 'late') AS finding,
       committed_date, approved_date, (approved_date - committed_date)::INT AS days_late,
       amount::DECIMAL(38, 8) AS amount
FROM compared
JOIN {eligibility} USING (purchase_id)
JOIN {effective_amount} USING (purchase_id)
WHERE status = 'eligible' AND committed_date <= ({today})
  AND (approved_date IS NULL OR approved_date > committed_date)
