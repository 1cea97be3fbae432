WITH spans AS (
    SELECT *, lead(day) OVER (PARTITION BY purchase_id ORDER BY logged_at, log_id) AS next_day
    FROM {purchase_moves}
), sums AS (
    SELECT purchase_id, owner_code, state, count(w.day) AS spent
    FROM spans s
    LEFT JOIN {workdays} w ON w.day > s.day AND w.day <= s.next_day
    WHERE s.next_day IS NOT NULL
    GROUP BY ALL
)
SELECT owner_code, state,
       count(*) AS purchases,
       avg(spent) AS mean_days,
       list(spent ORDER BY spent)[(count(*) + 1) // 2] AS median_days,
       list(spent ORDER BY spent)[(count(*) * 9 + 9) // 10] AS p90_days,
       max(spent) AS max_days
FROM sums
GROUP BY owner_code, state
