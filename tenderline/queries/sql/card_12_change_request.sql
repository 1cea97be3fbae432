WITH request AS (
    SELECT *,
           if(EXISTS (FROM {parallel_requests} o
                      WHERE o.purchase_id = r.purchase_id AND o.thread_name <> 'zni24'), 1, 2) AS n
    FROM {card_requests} r
    WHERE card_id = 12
), rule AS ({change_rule})
SELECT * FROM ({outcome})
