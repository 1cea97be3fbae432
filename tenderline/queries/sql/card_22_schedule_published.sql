WITH reviewed AS (
    SELECT purchase_id, is_approved_plan,
           CASE
               WHEN amount >= 10000000 THEN est[16]
               WHEN is_single AND supplier_basis = 9 THEN est[15]
               WHEN amount >= 3000000 THEN if(type_group IN (1, 2), est[14], est[17])
               ELSE est[11]
           END AS ready,
           (date_trunc('month', ready)
               + if(day(ready) <= 14, INTERVAL 14 DAY, INTERVAL 1 MONTH))::DATE AS half
    FROM ({purchases})
), rule AS (
    SELECT purchase_id, is_approved_plan AS is_done,
           (SELECT max(day) FROM {flags_set}
            WHERE activity_id = purchase_id AND field = 'isapprovedplan' AND is_approved_plan) AS fact,
           coalesce((SELECT min(day) FROM {workdays} WHERE day >= half), half) AS anchor,
           3 AS lead_days
    FROM reviewed
)
SELECT * EXCLUDE (card_url) FROM ({outcome})
