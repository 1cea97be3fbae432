WITH notices AS (
    SELECT *, coalesce(publishing_date, est[23]) - limit_date AS days_late
    FROM ({purchases})
    WHERE NOT is_single AND days_late IS NOT NULL
)
SELECT level,
       CASE WHEN level >= 1 THEN owner_code END AS owner_code,
       CASE WHEN level = 2 THEN placing_method END AS placing_method,
       count(*) AS purchases,
       count(*) FILTER (days_late > 0) AS late_purchases,
       coalesce(sum(amount) FILTER (days_late > 0), 0) AS late_amount,
       avg(days_late) FILTER (days_late > 0) AS mean_late_days
FROM (SELECT *, unnest([0, 1, 2]) AS level FROM notices)
GROUP BY 1, 2, 3
