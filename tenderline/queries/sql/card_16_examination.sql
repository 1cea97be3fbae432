WITH rule AS (
    SELECT purchase_id, conclusion_date AS fact,
           CASE
               WHEN is_single THEN if(supplier_basis = 9, est[15], est[11])
               ELSE if(type_group IN (1, 2) OR amount >= 100000000, est[14], est[17])
           END AS anchor,
           if(amount < 50000000, 7, 13) AS lead_days
    FROM ({purchases}) p
    JOIN {lot_dates} l USING (purchase_id)
    WHERE amount >= 10000000
)
SELECT purchase_id, date_type, estimated_date, if(error IS NULL, s.indication, NULL) AS indication, error
FROM ({outcome}) o
LEFT JOIN {examination_status} s USING (purchase_id)
