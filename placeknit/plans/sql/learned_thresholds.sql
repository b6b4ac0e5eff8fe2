, scored AS MATERIALIZED (
    SELECT source_system, row_id % 5 = 0 AS held_out, verdict, $score AS key_score
    FROM (SELECT *, i.source_system, i.match_key AS a, m.match_key AS b FROM reviewed WHERE verdict IS NOT NULL)
), trials AS (
    SELECT source_system, threshold::INTEGER AS threshold, held_out, count(*) AS pairs,
        2 * count(*) FILTER (verdict AND key_score >= threshold)
            / greatest(count(*) FILTER (verdict) + count(*) FILTER (key_score >= threshold), 1) AS f1
    FROM scored, range(50, 101) t(threshold) GROUP BY ALL
)
SELECT source_system, threshold, train.pairs AS train_pairs, coalesce(test.pairs, 0) AS test_pairs,
    train.f1 AS train_f1, test.f1 AS test_f1
FROM (FROM trials WHERE NOT held_out) train LEFT JOIN (FROM trials WHERE held_out) test(sender, tested)
    ON sender IS NOT DISTINCT FROM source_system AND tested = threshold
QUALIFY row_number() OVER (PARTITION BY source_system ORDER BY train.f1 DESC, threshold DESC) = 1
