SELECT purchase_id,
       CASE
           WHEN calendar_code <> 1 THEN finish_date + duration_days
           WHEN calendar_code = 1 AND duration_days = 0 THEN d.day
           WHEN calendar_code = 1 AND duration_days > 0 THEN w.day
       END AS end_date,
       CASE
           WHEN calendar_code IS NULL THEN 'missing_calendar_id'
           WHEN end_date IS NULL THEN 'missing_anchor'
       END AS error
FROM purchase
LEFT JOIN {listed_days} d ON d.day = finish_date
LEFT JOIN {workdays} w ON w.n = d.passed + duration_days
WHERE finish_date IS NOT NULL
