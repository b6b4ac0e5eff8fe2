SELECT zip, match_key, customer_id, match_score, row_id AS last_row_id, observed_at AS last_seen,
    count(*) OVER (PARTITION BY zip, match_key) AS n_rows
FROM linked WHERE is_matched
QUALIFY row_number() OVER (PARTITION BY zip, match_key ORDER BY observed_at DESC NULLS LAST, row_id DESC) = 1
