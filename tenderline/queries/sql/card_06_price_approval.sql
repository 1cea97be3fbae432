WITH rule AS (
    SELECT p.purchase_id,
           g.agreed_date AS fact,
           CASE
               WHEN r.state IN ('stateinitiation', 'statepaused', 'stateagreedwithcomments') THEN ({today})
               WHEN r.state IN ('stateonagreement', 'statecheckfixremarks') THEN r.deadline_date
               WHEN r.state IS NOT NULL THEN NULL
               WHEN s.state = 'statematchingjip' THEN (
                   SELECT max(day) FROM {state_changes} c
                   WHERE c.activity_id = p.purchase_id AND new_text = '419' AND element_code = 1022
               )
               WHEN back_office = 1 AND NOT is_special THEN est[2]
               ELSE est[4]
           END AS anchor,
           CASE
               WHEN r.state IS NULL THEN 6
               WHEN r.state = 'stateinitiation' THEN 5
               WHEN r.state IN ('statepaused', 'stateagreedwithcomments') THEN 2
           END AS lead_days,
           (SELECT url FROM {activities} a WHERE a.activity_id = g.request_id) AS fact_url,
           r.card_url AS forecast_url
    FROM ({purchases}) p
    JOIN {amount_totals} t ON t.purchase_id = p.purchase_id
    LEFT JOIN {states} s ON s.activity_id = p.purchase_id
    LEFT JOIN {agreed_request} g ON g.purchase_id = p.purchase_id AND g.thread_name = 'approvalchainonc'
    LEFT JOIN {card_requests} r ON r.purchase_id = p.purchase_id AND r.card_id = 6
    WHERE determination_method <> 3 AND plan_total > 3000000
      AND (NOT is_single OR supplier_basis IN (3, 6, 9, 11, 12, 18, 22, 23, 30, 31, 32, 301))
)
SELECT * FROM ({outcome})
