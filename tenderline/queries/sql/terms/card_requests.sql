-- The newest request of each purchase and approval card.
SELECT n.card_id, r.* FROM {latest_request} n JOIN {requests} r USING (purchase_id, request_id)
