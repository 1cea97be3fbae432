SELECT day AS log_date,
       CASE
           WHEN l.activity_id IS NULL THEN 'no_activity_id'
           WHEN logged_at IS NULL THEN 'no_time'
           WHEN field IS NULL OR field = '' THEN 'no_field'
           WHEN a.activity_id IS NULL THEN 'unknown_activity'
           ELSE 'accepted'
       END AS outcome,
       count(*) AS log_rows
FROM {log} l
LEFT JOIN activity a ON a.activity_id = l.activity_id
GROUP BY ALL
