WITH rule AS (
    SELECT purchase_id, finish_date AS fact, if(is_single, est[22], est[27]) AS anchor, 11 AS lead_days
    FROM ({purchases})
    WHERE placing_method IN (2, 14, 7)
)
SELECT * EXCLUDE (card_url) FROM ({outcome})
