WITH rule AS (
    SELECT purchase_id,
           (SELECT max(day) FROM {flags_set}
            WHERE activity_id = purchase_id AND field = 'isapprovedplan') AS fact,
           est[18] AS anchor,
           14 AS lead_days
    FROM ({purchases})
    WHERE amount > 500000000
)
SELECT * EXCLUDE (card_url) FROM ({outcome})
