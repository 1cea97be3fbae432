WITH wanted AS (
    SELECT DISTINCT lower(rtrim(code)) AS code
    FROM activity JOIN activity_log USING (activity_id)
    WHERE code IS NOT NULL AND logged_at >= TIMESTAMP '2021-05-14'
), appended AS (SELECT purchase_id, count(*) AS added FROM {forecast_refresh} GROUP BY ALL)
SELECT w.code, s.purchase_id, coalesce(s.status, 'not_found') AS status, s.card_id,
       if(s.purchase_id IS NULL, 'not_found', s.error) AS error,
       if(s.purchase_id IS NULL OR s.error IS NOT NULL, -1, 0) AS return_code,
       coalesce(a.added, 0) AS rows_appended,
       if(s.purchase_id IS NULL, 'No purchase with a code and a state was found', s.message) AS message
FROM wanted w
LEFT JOIN {forecast_status} s ON lower(rtrim(s.code)) = w.code
LEFT JOIN appended a ON a.purchase_id = s.purchase_id
