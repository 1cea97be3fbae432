WITH facts AS (FROM ({current_rows}) WHERE date_type = 3),
observed AS (
    SELECT s.card_id, p.owner_code, s.rule_days,
           (SELECT count(*) FROM {workdays}
            WHERE day > a.estimated_date AND day <= b.estimated_date) AS took
    FROM (VALUES (2, 1, 7), (11, 10, 1), (19, 18, 14), (26, 23, 15), (30, 27, 11))
        s (card_id, anchor_id, rule_days)
    JOIN facts a ON a.card_id = s.anchor_id
    JOIN facts b ON b.card_id = s.card_id AND b.purchase_id = a.purchase_id
    JOIN purchase p ON p.purchase_id = a.purchase_id
    WHERE b.estimated_date >= a.estimated_date
)
SELECT card_id, owner_code, rule_days,
       count(*) AS observations,
       avg(took) AS mean_days,
       (sum(took) + 10 * (SELECT avg(took) FROM observed g WHERE g.card_id = o.card_id))
           / (count(*) + 10) AS learned_days
FROM observed o
GROUP BY card_id, owner_code, rule_days
