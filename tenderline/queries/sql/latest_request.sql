WITH threads (card_id, thread) AS (
    VALUES (3, 'approvalchaintzforcp'), (6, 'approvalchainonc'), (7, 'approvalchainsetofdocuments'),
           (12, 'zni24'),
           (20, 'zni34'), (20, 'zniexpert34negative'), (20, 'zniexpert34positive'), (20, 'zni34otmena'),
           (29, 'zni45proektgk'), (29, 'zni45proektgkdisagreements'), (29, 'zniep34')
)
SELECT purchase_id, card_id, request_id, thread_name, state_name,
       count(*) OVER (PARTITION BY purchase_id, card_id) AS request_count
FROM {linked_requests} r
JOIN threads t ON t.thread = lower(rtrim(r.thread_name))
WHERE card_id <> 3 OR lower(rtrim(state_name)) NOT IN ('statecanceled', 'staterejected')
QUALIFY request_id = max(request_id) OVER (PARTITION BY purchase_id, card_id)
