WITH logged AS (
    SELECT purchase_id,
           max(day) FILTER (old_text = '1301') AS fact,
           max(day) FILTER (new_text = '1299') AS begun
    FROM purchase
    JOIN {state_changes} c ON activity_id = purchase_id AND element_code = 1022
    WHERE contract_type IN (20, 35, 36, 47)
    GROUP BY purchase_id
    HAVING bool_or(new_text = '1299')
), rule AS (
    SELECT l.purchase_id, fact,
           if(begun <= ({today}), ({today}), begun) AS anchor,
           if(begun <= ({today}), 1, 5) AS lead_days,
           r.card_url AS fact_url,
           r.card_url AS forecast_url
    FROM logged l
    LEFT JOIN {card_requests} r ON r.purchase_id = l.purchase_id AND r.card_id = 3
)
SELECT * FROM ({outcome})
