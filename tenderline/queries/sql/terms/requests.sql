-- The requests of each purchase, with all that the cards ask about them.
SELECT l.*, s.* EXCLUDE (request_id),
       lower(rtrim(l.thread_name)) AS thread,
       lower(rtrim(l.state_name)) AS state,
       (SELECT max(day) FROM {state_changes} c
        WHERE c.activity_id = l.request_id AND new_text = '999') AS agreed
FROM {linked_requests} l
JOIN {review_summary} s USING (request_id)
