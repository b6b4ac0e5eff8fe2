SELECT customer_id, postal_code, customer_desc, street_address, latitude_coordinate, longitude_coordinate, region,
    change_id AS last_change_id
FROM deciding WHERE NOT is_deleted
