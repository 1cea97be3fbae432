SELECT * FROM {forecast_refresh}
WHERE purchase_id IN (
    SELECT activity_id FROM activity_log
    UNION SELECT parent_id FROM activity_relation JOIN activity_log ON activity_id = child_id
)
