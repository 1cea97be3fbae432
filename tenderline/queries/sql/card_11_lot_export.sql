WITH rule AS (
    SELECT purchase_id, export_date AS fact, est[10] AS anchor, 1 AS lead_days
    FROM ({purchases}) p
    JOIN {lot_dates} l USING (purchase_id)
)
SELECT * EXCLUDE (card_url) FROM ({outcome})
