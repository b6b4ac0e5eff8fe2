SELECT t.*, best_match, match_score, customer_id, is_matched, match_type
FROM incoming_locations t JOIN linked USING (row_id)
