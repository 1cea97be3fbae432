SELECT activity_id, lower(rtrim(l.field_name)) AS field_name, new_value AS current_value,
       log_id, account, logged_at
FROM activity_log l
WHERE activity_id IS NOT NULL AND l.field_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY activity_id, lower(rtrim(l.field_name)) ORDER BY logged_at DESC NULLS LAST, log_id DESC
) = 1
