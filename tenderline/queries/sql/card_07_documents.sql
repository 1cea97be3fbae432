WITH rule AS (
    SELECT p.purchase_id,
           CASE
               WHEN owner_code = 37 OR coalesce(amount, 0) < 3000000
                   THEN if(r.state = 'stateagreed', r.agreed, NULL)
               ELSE if(r.is_vetoed, r.agreed, r.approved_date)
           END AS fact,
           CASE
               WHEN r.state IN ('stateinitiation', 'statepaused', 'stateagreedwithcomments') THEN ({today})
               WHEN r.state IN ('stateonagreement', 'statefinaldecision')
                   THEN if(r.deadline_date <= ({today}), ({today}), r.deadline_date)
               WHEN r.state IS NOT NULL THEN NULL
               WHEN s.state = 'statepreparesetofdocuments' THEN (
                   SELECT max(day) FROM {state_changes} c
                   WHERE c.activity_id = p.purchase_id AND new_text = '420' AND element_code = 1022
               )
               ELSE (
                   SELECT arg_min(d.day, list_position([est[6], est[2], est[3], est[4]], d.day))
                   FROM {listed_days} d
                   WHERE d.day IN (est[6], est[2], est[3], est[4])
                     AND d.passed + if(owner_code IN (37, 257), 9, 7) <= (SELECT max(n) FROM {workdays})
               )
           END AS anchor,
           if(owner_code IN (37, 257), 9, 7) AS whole_days,
           CASE
               WHEN r.state IS NULL THEN whole_days
               WHEN r.state = 'stateinitiation' THEN whole_days - 1
               WHEN r.state = 'statefinaldecision' THEN 2 * r.pending_steps
               ELSE whole_days - 3
           END AS lead_days,
           r.card_url AS fact_url,
           r.card_url AS forecast_url
    FROM ({purchases}) p
    LEFT JOIN {states} s ON s.activity_id = p.purchase_id
    LEFT JOIN {card_requests} r ON r.purchase_id = p.purchase_id AND r.card_id = 7
)
SELECT * FROM ({outcome})
