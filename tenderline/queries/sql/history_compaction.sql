WITH marked AS (
    SELECT *,
           (estimated_date, card_url, indication, deviation_days, true) IS DISTINCT FROM
               lag((estimated_date, card_url, indication, deviation_days, true)) OVER (
                   PARTITION BY purchase_id, card_id, date_type
                   ORDER BY version_no NULLS FIRST, history_id
               ) AS is_kept
    FROM forecast_history
    WHERE purchase_id IS NOT NULL AND card_id IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (is_kept) OVER (
               PARTITION BY purchase_id, card_id, date_type ORDER BY version_no NULLS FIRST, history_id
           )::INT AS kept_no
    FROM marked
)
SELECT history_id, purchase_id, card_id, date_type, kept_no AS version_no,
       estimated_date, card_url, indication, deviation_days,
       count(*) OVER (PARTITION BY purchase_id, card_id, date_type, kept_no) AS merged_rows,
       kept_no = max(kept_no) OVER (PARTITION BY purchase_id, card_id, date_type) AS is_current
FROM numbered
QUALIFY is_kept
