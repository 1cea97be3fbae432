-- The dictionaries, with folded names.
SELECT *, lower(rtrim(sys_name)) AS name FROM code_list
