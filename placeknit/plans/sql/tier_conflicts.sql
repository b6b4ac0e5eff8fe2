SELECT row_id, x.customer_id AS geo_customer_id, x.match_score AS geo_score,
    y.customer_id AS address_customer_id, y.match_score AS address_score
FROM tier_winners x JOIN tier_winners y USING (row_id) WHERE x.tier < y.tier AND x.customer_id <> y.customer_id
