WITH rule AS (
    SELECT purchase_id,
           (SELECT max(day) FROM {state_changes}
            WHERE activity_id = purchase_id AND old_text = '931' AND new_text IS DISTINCT FROM '413'
              AND activity_type = 27 AND element_code = 1022) AS fact,
           est[1] AS anchor,
           7 AS lead_days
    FROM ({purchases})
    WHERE back_office = 1 AND NOT is_special
)
SELECT * EXCLUDE (card_url) FROM ({outcome})
