WITH reviews AS (
    SELECT *, deadline_at::DATE <= ({today}) AS is_due,
           verdict = 1 AND approved_at::DATE > deadline_at::DATE AS is_late,
           (SELECT count(*) FROM {workdays}
            WHERE day > deadline_at::DATE AND day <= approved_at::DATE) AS lateness
    FROM request_reviewer
    WHERE user_id IS NOT NULL AND NOT is_deleted
)
SELECT user_id, u.account,
       count(*) AS reviews,
       count(*) FILTER (verdict = 0) AS waiting,
       count(*) FILTER (verdict = 0 AND is_due) AS overdue,
       count(*) FILTER (verdict = -1) AS rejections,
       count(*) FILTER (is_late) AS late_approvals,
       avg(lateness) FILTER (is_late) AS mean_late_workdays
FROM reviews
LEFT JOIN user_account u USING (user_id)
GROUP BY ALL
