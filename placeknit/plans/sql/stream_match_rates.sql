SELECT make_timestamp(epoch_us(observed_at))::DATE AS observed_day, source_system, count(*) AS n_rows,
    count(*) FILTER (match_type = 'lat-long') AS geo_matches,
    count(*) FILTER (match_type = 'address-zip') AS address_matches, count(match_type) / count(*) AS match_rate
FROM linked WHERE observed_at IS NOT NULL GROUP BY ALL
