WITH logged AS (
    SELECT purchase_id, day,
           min(day) FILTER (field = 'stateid' AND new_text IN ('490', '498', '499'))
               OVER (PARTITION BY purchase_id) AS ended
    FROM {log} l
    JOIN purchase ON purchase_id = activity_id
    WHERE day <= ({today})
), gaps AS (
    SELECT purchase_id, ended, day AS quiet_since,
           lead(day) OVER (PARTITION BY purchase_id ORDER BY day) AS resumed_on
    FROM (SELECT DISTINCT * FROM logged WHERE ended IS NULL OR day <= ended)
), silences AS (
    SELECT purchase_id, quiet_since, resumed_on,
           (coalesce(resumed_on, ({today})) - quiet_since)::INT AS quiet_days
    FROM gaps
    WHERE resumed_on IS NOT NULL OR ended IS NULL
)
SELECT * FROM silences WHERE quiet_days > 30
