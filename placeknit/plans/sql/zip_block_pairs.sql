SELECT zip, match_key, best_match AS master_key, match_score,
    count(DISTINCT row_id) AS incoming_rows, count(DISTINCT master_row) AS master_rows
FROM accepted JOIN incoming USING (row_id) WHERE tier = 2 GROUP BY ALL
