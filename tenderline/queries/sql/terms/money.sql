-- The money rows under a listed config, with its folded name.
SELECT v.*, c.name, c.is_deleted
FROM financial_value v
JOIN {codes} c ON c.list_name = 'config' AND c.code = v.config_code
