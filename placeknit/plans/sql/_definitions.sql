WITH RECURSIVE raw_rows AS (
    SELECT 'master' AS side, master_row AS row_no, postal_code, customer_desc, street_address,
        latitude_coordinate::VARCHAR AS latitude, longitude_coordinate::VARCHAR AS longitude
    FROM master_locations
    UNION ALL
    SELECT 'incoming', row_id, postal_code, customer_desc, street_address_line_1, latitude, longitude
    FROM incoming_locations
    UNION ALL
    SELECT DISTINCT 'change', change_id, postal_code, customer_desc, street_address,
        latitude_coordinate::VARCHAR, longitude_coordinate::VARCHAR
    FROM master_changes
), stripped AS (
    SELECT *, regexp_replace(postal_code, '\P{Nd}', '', 'g') AS digits,
        list_transform([customer_desc, coalesce(street_address, '')], lambda text: regexp_replace(
            regexp_replace(text, '[[:punct:]]', '', 'g'), '\A$space+|$space+\z', '', 'g')) AS texts,
        list_transform([latitude, longitude], lambda text: regexp_replace(
            coalesce(text, 'nan'), '\A$space+|$space+\z', '', 'g')) AS numerals
    FROM raw_rows
), converted AS (
    -- DuckDB's lower knows neither the dotted capital I nor the final sigma.
    SELECT *, list_transform(texts, lambda text: lower(regexp_replace(
            replace(text, 'İ', 'i' || chr(775)), '(\pL\pM*)Σ(\pM*(?:[^\pL\pM]|\z))', '\1ς\2', 'g'))) AS lowered,
        CASE WHEN list_bool_and(list_transform(numerals, lambda text: regexp_full_match(
            text, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)')))
        THEN list_transform(numerals, lambda text: CASE WHEN isfinite(TRY_CAST(text AS DOUBLE))
            THEN TRY_CAST(text AS DOUBLE) + 0.0 END) END AS numbers
    FROM stripped
), cleaned AS MATERIALIZED (
    SELECT side, row_no, postal_code, customer_desc, street_address,
        lpad(digits, 5, '0') AS zip, lowered[1] AS name, lowered[2] AS address,
        coalesce(lowered[1], '') || ' ' || lowered[2] AS match_key, numbers[1] AS exact_lat, numbers[2] AS exact_lon,
        printf('%.3f', numbers[1])::DOUBLE + 0.0 AS lat, printf('%.3f', numbers[2])::DOUBLE + 0.0 AS lon,
        -- One bit per character and repeat. Each bit in which two match keys differ costs an edit.
        list_bit_or(list_transform(range(1, length(match_key) + 1), lambda k: 1::HUGEINT << (
            (7 * unicode(match_key[k]) + len(string_split(match_key[:k], match_key[k]))) % 127))) AS letters
    FROM converted
), incoming AS (
    SELECT t.*, zip, name, address, match_key, lat, lon, letters
    FROM incoming_locations t JOIN cleaned ON side = 'incoming' AND row_no = row_id
), master AS (
    SELECT t.*, zip, name, address, match_key, lat, lon, letters
    FROM master_locations t JOIN cleaned ON side = 'master' AND row_no = master_row
), candidates AS (
    SELECT * FROM master WHERE customer_id IS NOT NULL
), compared AS (
    SELECT row_id, master_row, customer_id, 1 AS tier, 'lat-long' AS match_type, 80 AS threshold,
        i.name AS a, m.name AS b
    FROM incoming i JOIN candidates m USING (zip, lat, lon)
    UNION ALL
    SELECT row_id, master_row, customer_id, 2, 'address-zip', 85, i.match_key, m.match_key
    FROM incoming i JOIN candidates m USING (zip)
    WHERE bit_count(xor(i.letters, m.letters)) <= 0.15 * (strlen(i.match_key) + strlen(m.match_key))
), plausible AS MATERIALIZED (
    SELECT * FROM compared WHERE $bound >= threshold
), accepted AS MATERIALIZED (
    SELECT *, b AS best_match, $score AS match_score FROM plausible WHERE match_score >= threshold
), tier_winners AS (
    SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY row_id, tier ORDER BY match_score DESC, master_row) = 1
), winners AS (
    SELECT * FROM tier_winners QUALIFY tier = min(tier) OVER (PARTITION BY row_id)
), linked AS (
    SELECT i.*, master_row, best_match, match_score, customer_id, tier IS NOT NULL AS is_matched, match_type
    FROM incoming i LEFT JOIN winners USING (row_id)
), plausible_anywhere AS MATERIALIZED (
    SELECT i.row_id, m.master_row, m.customer_id, i.match_key AS a, m.match_key AS b
    FROM linked i, candidates m WHERE NOT is_matched AND m.zip IS NOT NULL
        AND CASE WHEN bit_count(xor(i.letters, m.letters)) <= 0.15 * (strlen(a) + strlen(b)) THEN $bound >= 85 END
), won_anywhere AS (
    SELECT row_id, master_row, customer_id, b AS best_match, $score AS match_score FROM plausible_anywhere
    QUALIFY match_score >= 85 AND row_number() OVER (PARTITION BY row_id ORDER BY match_score DESC, master_row) = 1
), plausible_by_name AS MATERIALIZED (
    SELECT i.row_id, m.master_row, m.customer_id, i.name AS a, m.name AS b
    FROM linked i JOIN candidates m USING (zip) WHERE NOT is_matched AND $bound >= 75
), won_by_name AS (
    SELECT row_id, master_row, customer_id, b AS best_match, $score AS match_score FROM plausible_by_name
    QUALIFY match_score >= 75 AND row_number() OVER (PARTITION BY row_id ORDER BY match_score DESC, master_row) = 1
), reviewed AS (
    SELECT row_id, master_row, i, m, CASE WHEN lead <> 0 THEN lead > 0 END AS verdict
    FROM (
        SELECT row_id, master_row, sum(2 * is_same::INTEGER - 1) AS lead
        FROM (SELECT DISTINCT review_id, row_id, master_row, is_same FROM reviewed_pairs) GROUP BY ALL
    ) JOIN incoming i USING (row_id) JOIN master m USING (master_row)
), plausible_duplicates AS MATERIALIZED (
    SELECT x.master_row AS master_row_a, y.master_row AS master_row_b,
        x.customer_id AS customer_id_a, y.customer_id AS customer_id_b, match_type, threshold,
        if(threshold = 80, x.name, x.match_key) AS a, if(threshold = 80, y.name, y.match_key) AS b
    FROM candidates x JOIN candidates y USING (zip), (VALUES ('lat-long', 80), ('address-zip', 85)) t(match_type, threshold)
    WHERE x.master_row < y.master_row AND x.customer_id <> y.customer_id AND x.name <> '' AND y.name <> ''
        AND (threshold = 85 OR x.lat = y.lat AND x.lon = y.lon) AND $bound >= threshold
), duplicates AS MATERIALIZED (
    SELECT *, $score AS match_score FROM plausible_duplicates WHERE match_score >= threshold
    QUALIFY threshold = min(threshold) OVER (PARTITION BY master_row_a, master_row_b)
), connected(customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM candidates
    UNION
    SELECT customer_id, target FROM connected JOIN (
        SELECT unnest([customer_id_a, customer_id_b]) AS other_id, unnest([customer_id_b, customer_id_a]) AS target
        FROM duplicates
    ) USING (other_id)
), clusters AS (
    SELECT customer_id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM connected GROUP BY ALL
), change_log AS (
    SELECT * EXCLUDE (master_row), 'master' AS side, master_row AS row_no, false AS is_deleted FROM master_locations
    QUALIFY customer_id IS NOT NULL AND master_row = min(master_row) OVER (PARTITION BY customer_id)
    UNION ALL BY NAME
    SELECT DISTINCT *, 'change' AS side, change_id AS row_no FROM master_changes
), deciding AS (
    SELECT *, count(change_id) OVER (PARTITION BY customer_id) AS n_changes FROM change_log
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
