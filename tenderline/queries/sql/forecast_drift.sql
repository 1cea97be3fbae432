WITH moves AS (
    SELECT *, estimated_date - lag(estimated_date) OVER series AS shift, row_number() OVER series AS n
    FROM forecast_history
    WHERE date_type = 2 AND purchase_id IS NOT NULL AND card_id IS NOT NULL
      AND estimated_date IS NOT NULL
    WINDOW series AS (PARTITION BY purchase_id, card_id ORDER BY version_no NULLS FIRST, history_id)
)
SELECT purchase_id, card_id,
       count(*) AS versions,
       arg_min(estimated_date, n) AS first_date,
       arg_max(estimated_date, n) AS last_date,
       (last_date - first_date)::INT AS net_days,
       count(*) FILTER (shift > 0) AS postponements,
       count(*) FILTER (shift < 0) AS advances,
       coalesce(max(shift) FILTER (shift > 0), 0)::INT AS largest_slip
FROM moves
GROUP BY purchase_id, card_id
