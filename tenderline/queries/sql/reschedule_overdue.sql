WITH waiting AS (
    SELECT review_id, request_id, deadline_at::DATE AS deadline_date,
           coalesce(deadline_at::DATE <= ({today}), false) AS is_overdue,
           if(deadline_at::DATE <= ({today}), ({today}), deadline_at::DATE) AS counted_from
    FROM request_reviewer
    WHERE NOT is_deleted AND verdict = 0
)
SELECT review_id, request_id, deadline_date, is_overdue,
       if(is_overdue, ({next_workday}), deadline_date) AS expected_date,
       w.day AS decision_date
FROM waiting
LEFT JOIN {listed_days} d ON d.day = counted_from
LEFT JOIN {workdays} w ON w.n = d.passed + 2
