WITH spans AS (
    SELECT *,
           lead(day, 1, DATE '9999-12-31') OVER (
               PARTITION BY purchase_id ORDER BY logged_at, log_id
           ) AS next_day
    FROM {purchase_moves}
)
SELECT w.day AS calendar_date, state, count(*) AS purchases
FROM spans s
JOIN {workdays} w ON w.day >= s.day AND w.day < s.next_day
WHERE w.day <= ({today})
GROUP BY ALL
