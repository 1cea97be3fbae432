SELECT purchase_id, card_id, date_type, version_no, estimated_date, card_url, indication,
       deviation_days, c.sys_name AS card_name, c.tab_no
FROM ({current_rows}) h
JOIN code_list c ON c.list_name = 'card' AND c.code = h.card_id AND NOT c.is_deleted
