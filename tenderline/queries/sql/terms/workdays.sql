-- The working days, numbered from 1.
SELECT calendar_date AS day, row_number() OVER (ORDER BY calendar_date) AS n
FROM work_calendar
WHERE calendar_date = working_date
