WITH starts AS (
    SELECT activity_id, logged_at, log_id, new_text AS state
    FROM {state_changes}
    WHERE activity_id IS NOT NULL AND logged_at IS NOT NULL AND new_text IS NOT NULL
    QUALIFY new_text IS DISTINCT FROM
        lag(new_text) OVER (PARTITION BY activity_id ORDER BY logged_at, log_id)
)
SELECT activity_id, row_number() OVER life AS stay_no, state,
       logged_at AS entered_at,
       lead(logged_at) OVER life AS left_at,
       row_number() OVER (PARTITION BY activity_id, state ORDER BY logged_at, log_id) AS visit_no
FROM starts
WINDOW life AS (PARTITION BY activity_id ORDER BY logged_at, log_id)
