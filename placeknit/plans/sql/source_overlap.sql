, senders AS (
    SELECT source_system, list_distinct(list(customer_id)) AS customers FROM linked GROUP BY ALL
)
SELECT x.source_system AS source_a, y.source_system AS source_b, len(x.customers) AS customers_a,
    len(y.customers) AS customers_b, len(list_intersect(x.customers, y.customers)) AS shared_customers,
    shared_customers / nullif(customers_a + customers_b - shared_customers, 0) AS jaccard
FROM senders x JOIN senders y ON x.source_system < y.source_system
