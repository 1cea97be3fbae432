SELECT * FROM {log} WHERE field = 'stateid'
