WITH waiting AS (
    SELECT purchase_id, request_id, lower(rtrim(thread_name)) AS thread_name
    FROM {linked_requests}
    WHERE lower(rtrim(state_name)) NOT IN ('statecanceled', 'staterejected', 'stateagreed')
)
SELECT *,
       (SELECT count(*) FROM waiting o
        WHERE o.purchase_id = r.purchase_id AND o.thread_name <> r.thread_name) AS open_siblings,
       EXISTS (FROM waiting o
               WHERE o.purchase_id = r.purchase_id AND o.thread_name <> r.thread_name) AS has_open_sibling
FROM waiting r
