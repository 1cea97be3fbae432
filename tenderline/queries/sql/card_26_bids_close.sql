WITH rule AS (
    SELECT purchase_id, bids_close_date AS fact, est[23] AS anchor, 15 AS lead_days
    FROM ({purchases}) p
    JOIN {lot_dates} l USING (purchase_id)
    WHERE placing_method IN (2, 14)
)
SELECT * EXCLUDE (card_url) FROM ({outcome})
