SELECT row_id, zip AS postal_code, name AS customer_desc, address AS street_address_line_1,
    lat AS latitude, lon AS longitude, state_province_name, source_system, observed_at,
    best_match, match_score, customer_id, is_matched, match_type
FROM linked
