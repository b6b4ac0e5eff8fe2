SELECT row_id, first(customer_id ORDER BY (i.zip = m.zip) IS NOT TRUE, master_row) AS customer_id,
    bool_or((i.zip = m.zip) IS TRUE) AS same_zip, count(DISTINCT customer_id) AS n_customers
FROM incoming i JOIN candidates m USING (name, address) WHERE name <> '' AND address <> '' GROUP BY row_id
