SELECT log_id, activity_id, state_code, lead_days, c.day AS entered_date, w.day AS due_date
FROM {state_changes} c
JOIN (VALUES (413, 3), (931, 7), (1299, 5), (709, 1), (419, 6), (420, 7)) t (state_code, lead_days)
    ON c.new_text = t.state_code::VARCHAR
LEFT JOIN {listed_days} d ON d.day = c.day
LEFT JOIN {workdays} w ON w.n = d.passed + t.lead_days
