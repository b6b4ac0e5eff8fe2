, cases AS (
    SELECT source_system, verdict, (linked.customer_id = m.customer_id) IS TRUE AS predicted
    FROM reviewed JOIN linked USING (row_id) WHERE verdict IS NOT NULL AND m.customer_id IS NOT NULL
)
SELECT source_system,
    count(*) FILTER (predicted AND verdict) AS true_positives,
    count(*) FILTER (predicted AND NOT verdict) AS false_positives,
    count(*) FILTER (NOT predicted AND verdict) AS false_negatives,
    count(*) FILTER (NOT predicted AND NOT verdict) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS match_precision,
    true_positives / nullif(true_positives + false_negatives, 0) AS match_recall
FROM cases GROUP BY source_system
