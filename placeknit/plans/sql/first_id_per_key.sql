SELECT zip, match_key, min(m.master_row) AS master_row, arg_min(m.customer_id, m.master_row) AS customer_id,
    count(*) AS n_rows, coalesce(list_sort(list(DISTINCT m.customer_id) FILTER (m.customer_id <> winner)), []) AS hidden_customers
FROM (SELECT *, arg_min(customer_id, master_row) OVER (PARTITION BY zip, match_key) AS winner FROM candidates) m
WHERE zip IS NOT NULL GROUP BY zip, match_key
