SELECT row_id, w.match_type, w.customer_id, w.match_score,
    first(r.customer_id ORDER BY r.match_score DESC, r.master_row) AS rival_customer_id,
    max(r.match_score) AS rival_score, count(DISTINCT r.customer_id) AS n_rivals
FROM winners w JOIN accepted r USING (row_id, tier) WHERE r.customer_id <> w.customer_id GROUP BY ALL
