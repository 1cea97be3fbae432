-- Every day of the calendar, with the number of working days up to and including it.
SELECT calendar_date AS day,
       count(*) FILTER (calendar_date = working_date) OVER (ORDER BY calendar_date) AS passed
FROM work_calendar
