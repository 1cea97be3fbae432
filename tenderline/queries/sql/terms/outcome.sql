-- The fact, forecast or error of each row of `rule`. A forecast is lead_days working days after
-- the anchor, or the anchor itself without lead_days. Columns that a rule leaves out are null.
WITH stated AS (
    SELECT * FROM rule
    UNION ALL BY NAME
    SELECT NULL::DATE AS fact, NULL::INT AS lead_days, NULL::BOOLEAN AS keeps_past,
           NULL::BOOLEAN AS is_done, NULL::VARCHAR AS fact_url, NULL::VARCHAR AS forecast_url
    WHERE false
), timed AS (
    SELECT s.*,
           CASE
               WHEN s.lead_days IS NULL THEN s.anchor
               WHEN s.lead_days = 0 THEN d.day
               WHEN s.lead_days > 0 THEN w.day
           END AS due
    FROM stated s
    LEFT JOIN {listed_days} d ON d.day = s.anchor
    LEFT JOIN {workdays} w ON w.n = d.passed + s.lead_days
), dated AS (
    SELECT *,
           CASE
               WHEN fact IS NOT NULL OR is_done THEN fact
               WHEN due <= ({today}) AND keeps_past IS NOT TRUE THEN ({next_workday})
               ELSE due
           END AS day
    FROM timed
)
SELECT purchase_id,
       CASE WHEN fact IS NOT NULL THEN 3 WHEN day IS NOT NULL THEN 2 END AS date_type,
       day AS estimated_date,
       CASE WHEN fact IS NOT NULL THEN fact_url WHEN day IS NOT NULL THEN forecast_url END AS card_url,
       CASE
           WHEN day IS NOT NULL THEN NULL
           WHEN is_done THEN 'missing_fact_event'
           ELSE 'missing_anchor'
       END AS error
FROM dated
