WITH sent AS (
    SELECT activity_id AS request_id, min(logged_at) AS sent_at
    FROM {state_changes} c
    JOIN {activities} a USING (activity_id)
    WHERE kind = 'request' AND new_text = '975' AND logged_at IS NOT NULL
    GROUP BY ALL
), decisions AS (FROM {state_changes} WHERE new_text IN ('997', '998', '999'))
SELECT request_id, sent_at, d.logged_at AS decided_at,
       CASE d.new_text
           WHEN '999' THEN 'agreed' WHEN '997' THEN 'rejected' WHEN '998' THEN 'canceled' ELSE 'open'
       END AS outcome,
       (d.day - sent_at::DATE)::INT AS turnaround_days
FROM sent
LEFT JOIN decisions d ON d.activity_id = request_id AND d.logged_at >= sent_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY d.logged_at, d.log_id) = 1
