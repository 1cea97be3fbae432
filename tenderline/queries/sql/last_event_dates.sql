SELECT activity_id, event, subject, count(*) AS occurrences, max(day) AS last_date
FROM (
    SELECT activity_id, day, 'entered' AS event, new_text AS subject FROM {state_changes}
    UNION ALL SELECT activity_id, day, 'left', old_text FROM {state_changes}
    UNION ALL SELECT activity_id, day, 'set', field FROM {flags_set}
)
WHERE activity_id IS NOT NULL AND subject IS NOT NULL
GROUP BY ALL
