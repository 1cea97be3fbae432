WITH prices AS (
    SELECT activity_id, max(changed_at) FILTER (NOT is_deleted)::DATE AS started
    FROM {money}
    WHERE name IN ('financeimpplan', 'financeforecastprice')
    GROUP BY activity_id
), gated AS (
    SELECT p.purchase_id, m.started,
           CASE
               WHEN h.code IS NULL THEN 'not_found'
               WHEN p.contract_type = 34 OR p.contract_type BETWEEN 41 AND 46
                    OR p.placing_method IN (8, 9, 10, 16, 17)
                    OR h.schedule_end < TIMESTAMP '2021-01-01' THEN 'excluded'
               WHEN m.activity_id IS NOT NULL AND EXISTS (
                   FROM {last_records} r
                   WHERE r.activity_id = p.purchase_id AND state IN ('statebasket', 'statecancelpurchase')
               ) THEN 'cancelled'
               WHEN m.activity_id IS NULL THEN 'no_price'
               WHEN m.started IS NULL THEN 'no_start'
               ELSE 'eligible'
           END AS status
    FROM purchase p
    LEFT JOIN {purchase_header} h ON h.purchase_id = p.purchase_id
    LEFT JOIN prices m ON m.activity_id = p.purchase_id
)
SELECT purchase_id, status, CASE WHEN status = 'eligible' THEN started END AS start_date FROM gated
