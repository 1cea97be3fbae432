-- The activities that have a state, with its folded name.
SELECT *, lower(rtrim(state_name)) AS state FROM {current_state} WHERE state_name IS NOT NULL
