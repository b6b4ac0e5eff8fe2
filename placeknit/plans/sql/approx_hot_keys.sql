SELECT field, field_value, count(*) AS est_rows
FROM (SELECT unnest(['zip', 'name', 'address']) AS field, unnest([zip, name, address]) AS field_value FROM incoming)
WHERE field_value IS NOT NULL GROUP BY ALL HAVING 200 * est_rows >= (SELECT count(*) FROM incoming)
