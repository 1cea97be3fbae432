WITH slots AS (
    SELECT lot_id, created_at::DATE AS export_date,
           export_date + (8 - isodow(export_date))::INT AS monday,
           (date_trunc('month', export_date)
               + if(day(export_date) <= 14, INTERVAL 14 DAY, INTERVAL 1 MONTH))::DATE AS half
    FROM lot_export
)
SELECT lot_id, export_date,
       coalesce((SELECT min(day) FROM {workdays} WHERE day >= export_date), export_date) AS workday,
       coalesce((SELECT min(day) FROM {workdays} WHERE day >= monday), monday) AS weekly_slot,
       coalesce((SELECT min(day) FROM {workdays} WHERE day >= half), half) AS half_month_slot
FROM slots
