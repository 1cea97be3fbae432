WITH contracts AS (FROM ({purchases}) WHERE placing_method IN (2, 14, 7)),
request AS (
    SELECT r.*, if(is_single, 1, 2) AS n
    FROM {requests} r
    JOIN contracts p ON p.purchase_id = r.purchase_id
    WHERE if(is_single, thread = 'zniep34', thread IN ('zni45proektgk', 'zni45proektgkdisagreements'))
    QUALIFY request_id = max(request_id) OVER (PARTITION BY r.purchase_id)
), rule AS (
    SELECT p.purchase_id,
           q.state = 'stateagreed' AS is_done,
           if(q.state = 'stateagreed', q.agreed, NULL) AS fact,
           if(c.purchase_id IS NULL, if(is_single, est[22], est[27]), c.anchor) AS anchor,
           if(c.purchase_id IS NULL, if(is_single, 1, 3), c.lead_days) AS lead_days,
           c.keeps_past, c.forecast_url
    FROM contracts p
    LEFT JOIN {card_requests} q ON q.purchase_id = p.purchase_id AND q.card_id = 29
    LEFT JOIN ({change_rule}) c ON c.purchase_id = p.purchase_id
)
SELECT * FROM ({outcome})
