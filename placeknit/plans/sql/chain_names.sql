, branches AS (
    SELECT DISTINCT zip, customer_id, array_to_string(
        list_filter(regexp_extract_all(name, '$word'), lambda word: regexp_matches(word, '[^0-9]')), ' ') AS base_name
    FROM candidates WHERE zip <> '00000'
)
SELECT base_name, count(DISTINCT zip) AS n_zips, count(DISTINCT customer_id) AS n_customers,
    count(DISTINCT zip) FILTER (in_zip > 1) AS crowded_zips
FROM (SELECT *, count(*) OVER (PARTITION BY base_name, zip) AS in_zip FROM branches)
WHERE base_name <> '' GROUP BY ALL HAVING n_zips >= 3
