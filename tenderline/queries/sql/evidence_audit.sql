WITH tracked AS (FROM {activities} WHERE kind IN ('purchase', 'request')),
last_changes AS (
    FROM {state_changes}
    WHERE logged_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY logged_at DESC, log_id DESC) = 1
)
SELECT purchase_id AS activity_id, 'plan_flag_without_event' AS finding
FROM purchase p
WHERE is_approved_plan AND NOT EXISTS (
    FROM {flags_set} f WHERE f.activity_id = p.purchase_id AND field = 'isapprovedplan' AND day IS NOT NULL
)
UNION ALL
SELECT purchase_id, 'no_notice_plan'
FROM purchase WHERE placing_method IS DISTINCT FROM 7 AND limit_date IS NULL
UNION ALL
SELECT purchase_id, 'no_execution_plan'
FROM purchase WHERE placing_method IN (2, 14, 7) AND execution_date IS NULL
UNION ALL
SELECT t.activity_id, 'agreed_without_event'
FROM tracked t JOIN {states} s USING (activity_id)
WHERE kind = 'request' AND state = 'stateagreed' AND NOT EXISTS (
    FROM {state_changes} c WHERE c.activity_id = t.activity_id AND new_text = '999' AND day IS NOT NULL
)
UNION ALL
SELECT activity_id, 'no_state' FROM tracked ANTI JOIN {states} s USING (activity_id)
UNION ALL
SELECT activity_id, 'several_last'
FROM tracked JOIN activity_record USING (activity_id)
WHERE is_last GROUP BY activity_id HAVING count(*) > 1
UNION ALL
SELECT activity_id, 'log_disagrees'
FROM tracked JOIN {states} s USING (activity_id) JOIN last_changes USING (activity_id)
WHERE new_text IS DISTINCT FROM state_code::VARCHAR
