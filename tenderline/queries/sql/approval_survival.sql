WITH requests AS (
    SELECT t.name AS thread_name, a.created_at::DATE AS created,
           (SELECT min(day) FROM {state_changes} c
            WHERE c.activity_id = a.activity_id AND new_text IN ('997', '998', '999')
              AND day BETWEEN a.created_at::DATE AND ({today})) AS decided_on
    FROM {activities} a
    JOIN {codes} t ON t.list_name = 'thread' AND t.code = a.thread_code AND NOT t.is_deleted
    WHERE a.kind = 'request' AND a.created_at::DATE <= ({today})
), ages AS (
    SELECT *, (coalesce(decided_on, ({today})) - created)::INT AS age_days FROM requests
), steps AS (
    SELECT thread_name, age_days,
           (SELECT count(*) FROM ages o
            WHERE o.thread_name IS NOT DISTINCT FROM a.thread_name
              AND o.age_days >= a.age_days) AS at_risk,
           count(*) AS decided
    FROM ages a
    WHERE decided_on IS NOT NULL
    GROUP BY thread_name, age_days
)
SELECT *, product(1 - decided / at_risk) OVER (PARTITION BY thread_name ORDER BY age_days) AS still_open
FROM steps
