WITH made AS (
    SELECT purchase_id,
           count(*) FILTER (error IS NULL) AS rows_made,
           max(card_id) FILTER (error IS NOT NULL) AS card_id,
           max(error) AS failure
    FROM {run}
    GROUP BY purchase_id
), ended AS (
    SELECT e.purchase_id, a.code,
           if(e.status = 'eligible', if(failure IS NULL, 'ok', 'failed'), e.status) AS status,
           m.card_id,
           if(e.status = 'not_found', 'not_found', failure) AS error,
           coalesce(m.rows_made, 0) AS rows_made
    FROM {eligibility} e
    LEFT JOIN activity a ON a.activity_id = e.purchase_id
    LEFT JOIN made m ON m.purchase_id = e.purchase_id
)
SELECT *,
       CASE error
           WHEN 'not_found' THEN 'No purchase with a code and a state was found'
           WHEN 'missing_anchor' THEN 'There is no date to forecast from'
           WHEN 'missing_fact_event' THEN 'The step is marked as done, but the log has no dated event for it'
           WHEN 'missing_plan' THEN 'The planned date is not filled in'
           WHEN 'missing_calendar_id' THEN 'The contract does not say which calendar its duration counts in'
       END || coalesce(' (card ' || card_id || ')', '') AS message
FROM ended
