WITH request AS (SELECT *, 2 AS n FROM {card_requests} WHERE card_id = 20),
rule AS ({change_rule})
SELECT * FROM ({outcome})
