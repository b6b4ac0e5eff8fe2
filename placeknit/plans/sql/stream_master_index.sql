SELECT customer_id, NOT is_deleted AS is_active, zip, name, match_key, lat, lon, n_changes
FROM deciding d LEFT JOIN cleaned c ON c.side = d.side AND c.row_no = d.row_no AND NOT is_deleted
