WITH requests AS (
    SELECT purchase_id, request_id, lower(rtrim(thread_name)) AS thread,
           lower(rtrim(state_name)) AS state,
           request_id < max(request_id) OVER (
               PARTITION BY purchase_id, lower(rtrim(thread_name))
           ) AS has_newer,
           (SELECT max(day) FROM {state_changes} c
            WHERE c.activity_id = r.request_id AND new_text = '999' AND activity_type = 37) AS agreed_date
    FROM {linked_requests} r
)
SELECT purchase_id, thread AS thread_name, request_id, agreed_date, has_newer
FROM requests
WHERE state = 'stateagreed' AND agreed_date IS NOT NULL
QUALIFY request_id = max(request_id) OVER (PARTITION BY purchase_id, thread)
