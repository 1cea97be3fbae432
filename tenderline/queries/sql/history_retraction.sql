WITH stored AS (FROM forecast_history),
standing AS MATERIALIZED (FROM ({current_rows})),
clean AS MATERIALIZED (
    WITH forecast_history AS (FROM stored WHERE card_id IN (17, 18)) FROM ({run})
), dated_cards AS (
    SELECT unnest(cards) AS card_id, generate_subscripts(cards, 1) AS place
    FROM (SELECT [1, 2, 3, 4, 6, 7, 8, 12, 9, 10, 11, 14, 15, 16, 19, 20, 22, 23, 26, 27, 29, 30, 32] AS cards)
), failures AS (
    SELECT purchase_id, place AS failed_at FROM clean JOIN dated_cards USING (card_id) WHERE error IS NOT NULL
), withdrawn AS MATERIALIZED (
    SELECT purchase_id, card_id, s.date_type, coalesce(s.version_no, 0) + 1 AS version_no,
           if(c.date_type IS NULL, 'not_applicable', 'evidence_gone') AS reason
    FROM standing s
    JOIN dated_cards USING (card_id)
    LEFT JOIN failures USING (purchase_id)
    LEFT JOIN (FROM clean WHERE date_type IN (2, 3)) c USING (purchase_id, card_id)
    WHERE purchase_id IN (SELECT purchase_id FROM {eligibility} WHERE status = 'eligible')
      AND (failed_at IS NULL OR place < failed_at)
      AND s.date_type IN (1, 2, 3) AND s.estimated_date IS NOT NULL
      AND (c.date_type IS NULL OR (s.date_type = 3 AND c.date_type = 2))
), refreshed AS (
    WITH forecast_history AS (
        FROM stored UNION ALL BY NAME SELECT * EXCLUDE (reason), 0 AS history_id FROM withdrawn
    ), timeline AS (
        FROM ({run}) WHERE error IS NULL AND purchase_id IN (SELECT purchase_id FROM withdrawn)
    )
    SELECT *, 'refreshed' AS reason FROM ({appended})
)
SELECT a.*, s.estimated_date AS old_date
FROM (FROM refreshed UNION ALL BY NAME FROM withdrawn) a
LEFT JOIN standing s USING (purchase_id, card_id, date_type)
