, edits AS (
    SELECT DISTINCT change_id, customer_id, changed_at, zip, name, match_key, lat, lon
    FROM master_changes JOIN cleaned ON side = 'change' AND row_no = change_id WHERE NOT is_deleted
), pairs AS MATERIALIZED (
    SELECT row_id, change_id, y.customer_id, changed_at, t.match_type, threshold,
        if(threshold = 80, x.name, x.match_key) AS a, if(threshold = 80, y.name, y.match_key) AS b
    FROM linked x JOIN edits y USING (zip), (VALUES ('lat-long', 80), ('address-zip', 85)) t(match_type, threshold)
    WHERE NOT is_matched AND x.name <> '' AND y.name <> ''
        AND epoch_us(changed_at) - epoch_us(observed_at) BETWEEN 0 AND 168 * 3600000000
        AND (threshold = 85 OR x.lat = y.lat AND x.lon = y.lon) AND $bound >= threshold
)
SELECT row_id, change_id, customer_id, changed_at, match_type, $score AS match_score FROM pairs
WHERE match_score >= threshold QUALIFY threshold = min(threshold) OVER (PARTITION BY row_id, change_id)
