WITH rule AS (
    SELECT purchase_id, est[11] AS anchor, 2 AS lead_days, true AS keeps_past
    FROM ({purchases})
    WHERE placing_method = 7 AND supplier_basis = 9
)
SELECT purchase_id, if(estimated_date < ({today}), 3, date_type) AS date_type, estimated_date, error
FROM ({outcome})
