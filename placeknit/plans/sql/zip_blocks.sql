SELECT zip, count(master_row) AS master_rows, count(row_id) AS incoming_rows, count(customer_id) AS candidates,
    count(customer_id) * count(row_id) AS pairs,
    CASE WHEN master_rows > 0 THEN row_number() OVER (ORDER BY min(master_row) NULLS LAST) END AS first_seen_rank
FROM (FROM master UNION ALL BY NAME FROM incoming) WHERE zip IS NOT NULL GROUP BY zip
