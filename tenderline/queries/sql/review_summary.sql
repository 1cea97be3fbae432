WITH live AS (FROM request_reviewer WHERE NOT is_deleted)
SELECT a.activity_id AS request_id,
       (SELECT deadline_at::DATE FROM live r
        WHERE r.request_id = a.activity_id AND verdict >= 0 AND deadline_at IS NOT NULL
        ORDER BY step_no DESC NULLS LAST, deadline_at DESC LIMIT 1) AS deadline_date,
       (SELECT count(DISTINCT step_no) FROM live r
        WHERE r.request_id = a.activity_id AND deadline_at IS NULL) AS pending_steps,
       (SELECT max(approved_at)::DATE FROM live r
        WHERE r.request_id = a.activity_id AND verdict = 1) AS approved_date,
       EXISTS (FROM live r WHERE r.request_id = a.activity_id AND verdict = -1) AS is_vetoed,
       EXISTS (
           FROM live r
           WHERE r.request_id = a.activity_id AND verdict < 0
             AND step_no = (SELECT max(step_no) FROM request_reviewer x WHERE x.request_id = r.request_id)
       ) AS last_step_rejected,
       list_max(a.vote_deadlines)::DATE AS vote_date
FROM {activities} a
WHERE a.kind = 'request'
