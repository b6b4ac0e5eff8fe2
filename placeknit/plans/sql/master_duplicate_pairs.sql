SELECT master_row_a, master_row_b, customer_id_a, customer_id_b, match_type, match_score FROM duplicates
