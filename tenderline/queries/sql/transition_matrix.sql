SELECT kind, old_text AS from_state, new_text AS to_state,
       count(*) AS moves,
       count(DISTINCT activity_id) AS activities,
       count(*) / sum(count(*)) OVER (PARTITION BY kind, old_text) AS share
FROM {state_changes} c
JOIN {activities} a USING (activity_id)
WHERE kind IN ('purchase', 'request')
GROUP BY kind, old_text, new_text
