, members AS (
    SELECT cluster_id, cluster_size, master_row, cleaned.*,
        abs(exact_lat) <= 90 AND abs(exact_lon) <= 180 AND (exact_lat <> 0 OR exact_lon <> 0) AS has_point
    FROM clusters JOIN master_locations USING (customer_id) JOIN cleaned ON side = 'master' AND row_no = master_row
), votes AS (
    SELECT cluster_id, master_row, unnest(['zip', 'name', 'address']) AS field,
        unnest([nullif(zip, '00000'), name, address]) AS value
    FROM members
), chosen AS (
    SELECT cluster_id, field, value FROM votes WHERE value <> '' GROUP BY cluster_id, field, value
    QUALIFY row_number() OVER (PARTITION BY cluster_id, field ORDER BY count(*) DESC, min(master_row)) = 1
)
SELECT cluster_id, max(value) FILTER (field = 'zip') AS zip, max(value) FILTER (field = 'name') AS name,
    max(value) FILTER (field = 'address') AS address,
    arg_min(exact_lat, master_row) FILTER (has_point) AS latitude,
    arg_min(exact_lon, master_row) FILTER (has_point) AS longitude,
    max(cluster_size) AS n_customers, count(DISTINCT master_row) AS n_rows
FROM members LEFT JOIN chosen USING (cluster_id) GROUP BY cluster_id
