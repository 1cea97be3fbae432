WITH due AS (
    SELECT e.card_id, a.amount, estimated_date <= ({today}) AS is_overdue,
           if(estimated_date <= ({today}), ({next_workday}), estimated_date) AS expected
    FROM ({last_estimate}) e
    JOIN {effective_amount} a USING (purchase_id)
    WHERE date_type = 2 AND NOT EXISTS (
        FROM {states} s
        WHERE s.activity_id = e.purchase_id AND state IN ('statebasket', 'statecancelpurchase')
    )
)
SELECT card_id, date_trunc('week', expected)::DATE AS week_start,
       count(*) AS purchases,
       count(*) FILTER (is_overdue) AS overdue,
       coalesce(sum(amount), 0) AS total_amount
FROM due
GROUP BY ALL
