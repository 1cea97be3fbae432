-- Each log row once, with folded text.
SELECT DISTINCT log_id, activity_id, activity_type, element_code, logged_at,
       logged_at::DATE AS day,
       lower(rtrim(field_name)) AS field,
       lower(rtrim(old_value)) AS old_text,
       lower(rtrim(new_value)) AS new_text,
       lower(rtrim(account)) AS account
FROM activity_log
