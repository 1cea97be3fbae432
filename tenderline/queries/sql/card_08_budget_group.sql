WITH rule AS (
    SELECT p.purchase_id,
           (SELECT max(day) FROM {state_changes}
            WHERE activity_id = p.purchase_id AND old_text = '991' AND new_text = '999'
              AND activity_type = 37 AND account = 'org\chair') AS fact,
           CASE
               WHEN r.state = 'statefinaldecision' AND NOT r.last_step_rejected
                   THEN if(r.deadline_date <= ({today}), ({today}), r.deadline_date)
               WHEN r.state = 'statevoterg' THEN r.vote_date
               ELSE est[7]
           END AS anchor,
           if(r.state = 'statevoterg', NULL, 2) AS lead_days,
           r.card_url AS fact_url,
           r.card_url AS forecast_url
    FROM ({purchases}) p
    JOIN {amount_totals} t ON t.purchase_id = p.purchase_id
    LEFT JOIN {card_requests} r ON r.purchase_id = p.purchase_id AND r.card_id = 7
    WHERE owner_code <> 37 AND estimate_total >= 3000000
)
SELECT * FROM ({outcome})
