SELECT row_id, latitude, longitude, best_match, match_score, customer_id, match_type
FROM tier_winners JOIN incoming_locations USING (row_id) WHERE tier = 2
