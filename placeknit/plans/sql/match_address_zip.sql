SELECT row_id, master_row, customer_id, best_match, match_score FROM winners WHERE tier = 2
