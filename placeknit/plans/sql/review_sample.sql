SELECT row_id, match_type, (floor(match_score / 5) * 5)::INTEGER AS score_band, customer_id, match_score,
    count(*) OVER (PARTITION BY match_type, score_band) AS stratum_rows
FROM winners QUALIFY row_number() OVER (PARTITION BY match_type, score_band ORDER BY sha256(row_id::VARCHAR)) <= 20
