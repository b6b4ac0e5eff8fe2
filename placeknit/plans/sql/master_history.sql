, counted AS (
    SELECT * FROM change_log QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT customer_id, (count(*) FILTER (NOT is_deleted) OVER in_time)::INTEGER AS version_no,
    changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to, change_id,
    postal_code, customer_desc, street_address, latitude_coordinate, longitude_coordinate, region
FROM counted WINDOW in_time AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST) QUALIFY NOT is_deleted
