SELECT row_id, best_match, match_score, customer_id, is_matched, match_type FROM linked
