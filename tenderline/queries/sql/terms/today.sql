DATE '2021-05-21'
