WITH seen AS (
    SELECT q.day::DATE AS snapshot_date, h.*
    FROM generate_series(DATE '2020-01-01', DATE '2021-04-01', INTERVAL 3 MONTH) q (day)
    JOIN forecast_history h ON h.created_at < q.day
    WHERE purchase_id IS NOT NULL AND card_id IS NOT NULL AND date_type IN (2, 3)
    QUALIFY row_number() OVER (
        PARTITION BY q.day, purchase_id, card_id, date_type
        ORDER BY version_no DESC NULLS LAST, history_id DESC
    ) = 1
)
SELECT snapshot_date, purchase_id, card_id, date_type, version_no, estimated_date
FROM seen
WHERE estimated_date IS NOT NULL
QUALIFY date_type = max(date_type) OVER (PARTITION BY snapshot_date, purchase_id, card_id)
