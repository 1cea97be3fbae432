WITH pairs AS (
    SELECT f.card_id,
           a.estimated_date - f.estimated_date AS miss,
           f.estimated_date - f.created_at::DATE AS ahead
    FROM forecast_history f
    JOIN ({current_rows}) a ON a.purchase_id = f.purchase_id AND a.card_id = f.card_id AND a.date_type = 3
    WHERE f.date_type = 2
)
SELECT card_id,
       CASE WHEN ahead <= 7 THEN 'week' WHEN ahead <= 30 THEN 'month' ELSE 'longer' END AS horizon,
       count(*) AS forecasts,
       avg(miss) AS mean_error,
       avg(abs(miss)) AS mean_abs_error,
       median(abs(miss))::DOUBLE AS median_abs_error,
       avg((abs(miss) <= 3)::INT) AS share_within_3
FROM pairs
WHERE miss IS NOT NULL AND ahead IS NOT NULL
GROUP BY ALL
