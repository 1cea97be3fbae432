WITH series AS (
    SELECT *, coalesce(created_at >= TIMESTAMP '2021-04-01', false) AS is_write,
           (estimated_date, card_url, indication, deviation_days, true) AS content
    FROM forecast_history
    WHERE purchase_id IS NOT NULL AND card_id IS NOT NULL AND date_type IS NOT NULL
), compared AS (
    SELECT *,
           max(version_no) FILTER (NOT is_write) OVER (
               PARTITION BY purchase_id, card_id, date_type
           ) AS highest,
           lag(content) OVER (
               PARTITION BY purchase_id, card_id, date_type
               ORDER BY is_write, if(is_write, created_at, NULL),
                        if(is_write, NULL, version_no) NULLS FIRST, history_id
           ) AS earlier
    FROM series
)
SELECT history_id, purchase_id, card_id, date_type,
       (coalesce(highest, 0) + row_number() OVER (
           PARTITION BY purchase_id, card_id, date_type ORDER BY created_at, history_id
       ))::INT AS version_no,
       estimated_date, card_url, indication, deviation_days
FROM compared
WHERE is_write AND content IS DISTINCT FROM earlier
