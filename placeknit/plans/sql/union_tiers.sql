SELECT row_id, master_row, customer_id, best_match, match_score, match_type FROM tier_winners
