SELECT min(row_id) AS row_id, zip, name, address, lat, lon, count(*) AS n_rows,
    count(DISTINCT source_system) AS n_sources, min(observed_at) AS first_seen, max(observed_at) AS last_seen
FROM incoming GROUP BY ALL
