SELECT * FROM won_by_name
