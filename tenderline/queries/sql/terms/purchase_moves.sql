-- The dated moves of purchases into a state.
SELECT p.purchase_id, p.owner_code, c.log_id, c.logged_at, c.day, c.new_text AS state
FROM purchase p
JOIN {state_changes} c ON c.activity_id = p.purchase_id
WHERE c.logged_at IS NOT NULL AND c.new_text IS NOT NULL
