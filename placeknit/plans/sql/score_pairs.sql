, scores AS (
    SELECT row_id, master_row, list($score ORDER BY field) AS each
    FROM (
        SELECT row_id, master_row, unnest([1, 2, 3]) AS field,
            unnest([i.name, i.address, i.match_key]) AS a, unnest([m.name, m.address, m.match_key]) AS b
        FROM reviewed
    ) GROUP BY row_id, master_row
)
SELECT row_id, master_row, each[1] AS name_score, each[2] AS address_score, each[3] AS key_score,
    (i.zip = m.zip) IS TRUE AS same_zip, (i.zip = m.zip AND i.lat = m.lat AND i.lon = m.lon) IS TRUE AS same_cell, verdict
FROM reviewed JOIN scores USING (row_id, master_row)
