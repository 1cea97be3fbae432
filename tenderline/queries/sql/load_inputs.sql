WITH counts (table_name, row_count, filled_keys, distinct_keys, not_live) AS (
    SELECT 'activity', count(*), count(activity_id), count(DISTINCT activity_id), NULL
    FROM activity
    UNION ALL
    SELECT 'purchase', count(*), count(purchase_id), count(DISTINCT purchase_id), NULL
    FROM purchase
    UNION ALL
    SELECT 'activity_relation', count(*), count(parent_id), count(DISTINCT parent_id), NULL
    FROM activity_relation
    UNION ALL
    SELECT 'activity_record', count(*), count(record_id), count(DISTINCT record_id), NULL
    FROM activity_record
    UNION ALL
    SELECT 'activity_log', count(*), count(log_id), count(DISTINCT log_id), NULL
    FROM activity_log
    UNION ALL
    SELECT 'financial_value', count(*), count(value_id), count(DISTINCT value_id), NULL
    FROM financial_value
    UNION ALL
    SELECT 'request_reviewer', count(*), count(review_id), count(DISTINCT review_id),
           count(*) FILTER (is_deleted IS NOT FALSE)
    FROM request_reviewer
    UNION ALL
    SELECT 'lot_export', count(*), count(lot_id), count(DISTINCT lot_id), NULL
    FROM lot_export
    UNION ALL
    SELECT 'forecast_history', count(*), count(history_id), count(DISTINCT history_id), NULL
    FROM forecast_history
    UNION ALL
    SELECT 'user_account', count(*), count(user_id), count(DISTINCT user_id),
           count(*) FILTER (is_deleted IS NOT FALSE)
    FROM user_account
    UNION ALL
    SELECT 'work_calendar', count(*), count(calendar_date), count(DISTINCT calendar_date), NULL
    FROM work_calendar
    UNION ALL
    SELECT 'code_list', count(*), count(list_name), count(DISTINCT list_name),
           count(*) FILTER (is_deleted IS NOT FALSE)
    FROM code_list
)
SELECT table_name, if(table_name = 'lot_export', 'catalog', 'main') AS source, row_count,
       row_count - filled_keys AS null_keys, distinct_keys, not_live
FROM counts
