"""Brute-force DuckDB reference SQL for three of the corpus queries, used by the tests to verify their results."""

NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\x00-\x20]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([concat_ws(' ', words[k], words[k + 1], words[k + 2], words[k + 3], words[k + 4])
            FOR k IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM worded
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, min(other_id) AS class_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached
GROUP BY doc_id
"""

BENCHMARK_LEAKS_SQL = r"""
WITH items AS (
    SELECT DISTINCT item_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM benchmark
), wanted AS (
    SELECT DISTINCT item_id, width,
        unnest([array_to_string(words[k : k + width - 1], ' ') FOR k IN range(1, len(words) - width + 2)]) AS shingle
    FROM (SELECT *, least(len(words), 5) AS width FROM items WHERE len(words) > 0)
), worded AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), ahead AS (
    SELECT doc_id, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING) AS five
    FROM placed
), held AS (
    SELECT DISTINCT doc_id, array_to_string(five[:width], ' ') AS shingle
    FROM ahead, (SELECT DISTINCT width FROM wanted)
)
SELECT doc_id, item_id, n_shingles, count(*) AS n_shared, count(*) / n_shingles AS containment
FROM held JOIN (SELECT *, count(*) OVER (PARTITION BY item_id) AS n_shingles FROM wanted) USING (shingle)
GROUP BY doc_id, item_id, n_shingles
HAVING 5 * count(*) >= 4 * n_shingles
"""

BENCHMARK_NEIGHBOURS_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
), terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY id) AS n,
        count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE NOT is_item GROUP BY id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_terms FROM postings
), scores AS (
    SELECT id AS item_id, doc_id,
        sum(floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
            * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * n_docs) // n_terms))))::BIGINT AS score
    FROM terms JOIN postings USING (term), corpus WHERE is_item GROUP BY id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""
