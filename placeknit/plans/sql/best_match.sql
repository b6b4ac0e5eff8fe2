, pairs AS MATERIALIZED (
    SELECT row_id, master_row, customer_id, i.customer_desc AS a, m.customer_desc AS b
    FROM incoming_locations i, master_locations m
    WHERE customer_id IS NOT NULL AND CASE WHEN 20 * abs(length(a) - length(b)) <= length(a) + length(b) THEN $bound >= 95 END
), closest AS (
    SELECT *, $score AS match_score FROM pairs
    QUALIFY match_score >= 95 AND row_number() OVER (PARTITION BY row_id ORDER BY match_score DESC, master_row) = 1
)
SELECT row_id, b AS best_match, match_score, customer_id, customer_id IS NOT NULL AS is_matched
FROM incoming_locations LEFT JOIN closest USING (row_id)
