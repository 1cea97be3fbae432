-- Where an overdue date moves to.
SELECT min(day) FROM {workdays} WHERE day > ({today})
