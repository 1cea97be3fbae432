WITH rule AS (
    SELECT purchase_id, final_protocol_date AS fact, est[26] AS anchor,
           if(placing_method = 2, 7, if(coalesce(plan_total, forecast_total) > 1000000, 9, 3)) AS lead_days
    FROM ({purchases}) p
    JOIN {amount_totals} t USING (purchase_id)
    WHERE placing_method IN (2, 14)
)
SELECT * EXCLUDE (card_url) FROM ({outcome})
