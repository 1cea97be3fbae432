WITH mondays AS (
    SELECT purchase_id, est[11] + (8 - isodow(est[11]))::INT AS monday
    FROM ({purchases})
    WHERE NOT is_single AND (type_group IN (1, 2) OR (type_group NOT IN (1, 2) AND amount >= 3000000))
), sittings AS (
    SELECT purchase_id, coalesce((SELECT min(day) FROM {workdays} WHERE day >= monday), monday) AS sitting
    FROM mondays
)
SELECT purchase_id,
       CASE WHEN sitting < ({today}) THEN 3 WHEN sitting IS NOT NULL THEN 2 END AS date_type,
       sitting AS estimated_date,
       CASE WHEN sitting IS NULL THEN 'missing_anchor' END AS error
FROM sittings
