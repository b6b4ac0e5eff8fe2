, texts AS (
    SELECT master_row, unnest(['name', 'address']) AS field,
        regexp_extract_all(unnest([i.name, i.address]), '$word') AS ours,
        regexp_extract_all(unnest([m.name, m.address]), '$word') AS theirs
    FROM reviewed WHERE verdict
), variants AS (
    SELECT *, list_filter(range(1, len(ours) + 1), lambda k: ours[k] <> theirs[k]) AS places
    FROM texts WHERE len(ours) = len(theirs) AND len(ours) >= 2
)
SELECT field, least(ours[places[1]], theirs[places[1]]) AS word_a, greatest(ours[places[1]], theirs[places[1]]) AS word_b,
    count(*) AS n_pairs, count(DISTINCT master_row) AS n_masters
FROM variants WHERE len(places) = 1 GROUP BY ALL HAVING n_masters >= 2
