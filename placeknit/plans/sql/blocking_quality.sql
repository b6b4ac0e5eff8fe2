, rules AS (
    SELECT ['zip', 'zip3', 'cell', 'coordinates', 'name', 'address', 'zip_word'] AS names
), keyed AS MATERIALIZED (
    SELECT side, row_no, unnest(names) AS rule_name, unnest([
        zip, zip[:3], zip || ' ' || lat || ' ' || lon, lat || ' ' || lon, nullif(name, ''), nullif(address, ''),
        zip || nullif(regexp_extract(name, '^$word'), '')
    ]) AS key
    FROM cleaned, rules
), kept AS (
    SELECT rule_name, x.row_no AS row_id, y.row_no AS master_row
    FROM keyed x JOIN keyed y USING (rule_name, key) WHERE x.side = 'incoming' AND y.side = 'master'
)
SELECT rule_name, count(kept.row_id) AS pairs, count(*) FILTER (verdict) AS true_pairs_kept,
    true_pairs_kept / (SELECT nullif(count(*), 0) FROM reviewed WHERE verdict) AS pair_recall
FROM (SELECT unnest(names) AS rule_name FROM rules) LEFT JOIN kept USING (rule_name)
LEFT JOIN (SELECT row_id, master_row, verdict FROM reviewed) USING (row_id, master_row) GROUP BY rule_name
