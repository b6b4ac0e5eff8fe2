, pairs AS MATERIALIZED (
    SELECT x.row_id, x.source_system, y.row_id AS listing_row_id, match_type, threshold,
        if(threshold = 80, x.name, x.match_key) AS a, if(threshold = 80, y.name, y.match_key) AS b
    FROM incoming x JOIN incoming y USING (zip), (VALUES ('lat-long', 80), ('address-zip', 85)) t(match_type, threshold)
    WHERE x.source_system IS DISTINCT FROM 'map_listings' AND y.source_system = 'map_listings'
        AND (threshold = 85 OR x.lat = y.lat AND x.lon = y.lon) AND $bound >= threshold
)
SELECT row_id, source_system, listing_row_id, b AS best_match, $score AS match_score, match_type
FROM pairs WHERE match_score >= threshold
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY threshold, match_score DESC, listing_row_id) = 1
