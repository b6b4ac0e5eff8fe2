SELECT zip, min(master_row) AS first_master_row, count(*) AS master_rows, count(customer_id) AS candidates,
    row_number() OVER (ORDER BY min(master_row)) AS first_seen_rank
FROM master WHERE zip IS NOT NULL GROUP BY zip
