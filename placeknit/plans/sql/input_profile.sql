, fields AS (
    SELECT side, unnest(['zip', 'name', 'address']) AS field, unnest(['00000', '', '']) AS blank,
        unnest([postal_code, customer_desc, street_address]) AS raw, unnest([zip, name, address]) AS clean
    FROM cleaned
)
SELECT side, field, count(blank) AS n_rows, count(blank) - count(raw) AS n_null,
    count(raw) FILTER (clean = blank) AS n_blank, count(raw) FILTER (clean <> raw) AS n_changed,
    count(DISTINCT raw) AS distinct_raw, count(DISTINCT clean) FILTER (raw IS NOT NULL) AS distinct_clean,
    max(length(raw))::INTEGER AS max_length
FROM unnest(['master', 'incoming']) s(side) CROSS JOIN unnest(['zip', 'name', 'address']) f(field)
LEFT JOIN fields USING (side, field) GROUP BY ALL
