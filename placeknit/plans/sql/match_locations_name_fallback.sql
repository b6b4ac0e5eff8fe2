SELECT row_id, best_match, match_score, customer_id, is_matched, match_type FROM linked ANTI JOIN won_by_name USING (row_id)
UNION ALL
SELECT row_id, best_match, match_score, customer_id, true, 'name-zip' FROM won_by_name
