WITH tenders AS (FROM ({purchases}) WHERE NOT is_single),
rule AS (
    SELECT purchase_id, publishing_date AS fact,
           CASE
               WHEN amount > 500000000 THEN est[19]
               WHEN amount < 3000000 THEN est[22]
               ELSE if(est[18] < est[22], est[22], est[18])
           END AS anchor,
           if(amount >= 50000000 AND amount < 100000000, 10, 6) AS lead_days
    FROM tenders
    WHERE limit_date IS NOT NULL
)
SELECT purchase_id, 1 AS seq, if(limit_date IS NULL, NULL, 1) AS date_type, limit_date AS estimated_date,
       NULL::INT AS indication, NULL::INT AS deviation_days,
       if(limit_date IS NULL, 'missing_plan', NULL) AS error
FROM tenders
UNION ALL
SELECT purchase_id, 2, date_type, estimated_date,
       3 - (estimated_date > limit_date)::INT, abs(estimated_date - limit_date)::INT, error
FROM ({outcome}) o
JOIN tenders USING (purchase_id)
