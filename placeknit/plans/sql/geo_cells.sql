SELECT zip, lat, lon, count(master_row) AS master_rows, count(DISTINCT customer_id) AS customers,
    count(DISTINCT name) FILTER (master_row IS NOT NULL) AS distinct_names, count(row_id) AS incoming_rows
FROM (FROM master UNION ALL BY NAME FROM incoming)
WHERE zip IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL HAVING master_rows > 0
