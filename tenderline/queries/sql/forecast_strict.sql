WITH failed AS (
    SELECT count(*) AS failures, arg_min(s, purchase_id) AS lowest
    FROM {forecast_status} s
    WHERE error IS NOT NULL
)
SELECT failures > 0 AS raised, failures, lowest.purchase_id, lowest.card_id, lowest.error,
       (SELECT count(*) FROM {forecast_refresh}) AS rows_appended,
       failures || ' failed; first purchase ' || lowest.purchase_id || ': ' || lowest.message AS message
FROM failed
