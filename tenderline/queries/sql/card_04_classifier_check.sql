WITH logged AS (
    SELECT activity_id AS purchase_id,
           max(day) FILTER (new_text = '709') AS entered,
           bool_or(new_text = '1299') AS was_drafted,
           bool_or(new_text = '1299' AND element_code = 1022) AS was_drafted_in_box
    FROM {state_changes}
    GROUP BY activity_id
), situations AS (
    SELECT *,
           CASE
               WHEN EXISTS (
                   FROM {last_records}
                   WHERE activity_id = p.purchase_id AND state = 'statecheckclassificatorscodes'
               ) THEN 'checking'
               WHEN back_office = 1 AND NOT is_special THEN 'back office'
               WHEN is_special AND was_drafted THEN 'specification'
               ELSE 'prepared'
           END AS situation
    FROM ({purchases}) p
    LEFT JOIN logged USING (purchase_id)
), rule AS (
    SELECT s.purchase_id,
           (SELECT max(logged_at)::DATE FROM {authorized_events}
            WHERE activity_id = s.purchase_id AND flag = 'iskpgzchecked' AND is_authorized) AS fact,
           CASE situation
               WHEN 'checking' THEN entered
               WHEN 'back office' THEN est[2]
               WHEN 'specification' THEN est[3]
               ELSE est[1]
           END AS anchor,
           CASE WHEN situation IN ('checking', 'prepared') THEN 1 END AS lead_days,
           CASE WHEN is_special AND was_drafted_in_box THEN r.card_url END AS fact_url
    FROM situations s
    LEFT JOIN {card_requests} r ON r.purchase_id = s.purchase_id AND r.card_id = 3
)
SELECT * FROM ({outcome})
