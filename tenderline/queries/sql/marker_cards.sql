SELECT p.purchase_id, m.card_id, 1 AS version_no
FROM purchase p, (VALUES (5), (21), (25), (28), (31)) m (card_id)
WHERE CASE m.card_id
          WHEN 21 THEN EXISTS (
              FROM forecast_history h
              JOIN code_list c ON c.list_name = 'card' AND c.code = h.card_id
              WHERE h.purchase_id = p.purchase_id AND c.tab_no = 3 AND NOT c.is_deleted
          )
          WHEN 28 THEN placing_method IN (2, 14)
          WHEN 31 THEN placing_method IN (2, 14, 7)
          ELSE true
      END
  AND NOT EXISTS (FROM forecast_history h WHERE h.purchase_id = p.purchase_id AND h.card_id = m.card_id)
