-- What the rows in `timeline` add to the history.
WITH made AS (
    SELECT *, row_number() OVER (series ORDER BY seq) AS place,
           first_value((estimated_date, card_url, indication, deviation_days))
               OVER (series ORDER BY seq DESC) AS last_content
    FROM timeline
    WINDOW series AS (PARTITION BY purchase_id, card_id, date_type)
)
SELECT m.purchase_id, m.card_id, m.date_type, (coalesce(c.version_no, 0) + place)::INT AS version_no,
       m.estimated_date, m.card_url, m.indication, m.deviation_days
FROM made m
LEFT JOIN ({current_rows}) c USING (purchase_id, card_id, date_type)
WHERE c.history_id IS NULL
   OR last_content IS DISTINCT FROM (c.estimated_date, c.card_url, c.indication, c.deviation_days)
