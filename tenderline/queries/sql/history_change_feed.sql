WITH loaded AS (
    SELECT *,
           CASE
               WHEN created_at >= TIMESTAMP '2021-05-01' THEN 6
               WHEN created_at >= TIMESTAMP '2021-01-01' THEN 1 + month(created_at)
               ELSE 1
           END AS loaded_in
    FROM forecast_history
    WHERE purchase_id IS NOT NULL AND card_id IS NOT NULL
), standing AS (
    SELECT *, (estimated_date, card_url, indication, deviation_days) AS content
    FROM loaded
    JOIN range(1, 7) commits (commit_no) ON loaded_in <= commit_no
    QUALIFY row_number() OVER (
        PARTITION BY commit_no, purchase_id, card_id, date_type
        ORDER BY version_no DESC NULLS LAST, history_id DESC
    ) = 1
)
SELECT a.commit_no::INT AS commit_no, a.purchase_id, a.card_id, a.date_type,
       if(b.history_id IS NULL, 'insert', 'update') AS change_type,
       a.history_id, a.version_no, a.estimated_date, a.card_url, a.indication, a.deviation_days,
       b.estimated_date AS old_date
FROM standing a
LEFT JOIN standing b
    ON b.commit_no = a.commit_no - 1 AND b.purchase_id = a.purchase_id AND b.card_id = a.card_id
   AND b.date_type IS NOT DISTINCT FROM a.date_type
WHERE b.history_id IS NULL OR a.content IS DISTINCT FROM b.content
