from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placeknit.llm import jaccard_join
from placeknit.llm.jaccard_join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_classes,
)
from placeknit.llm.lsh_forest import LshForest
from placeknit.llm.queries import near_duplicate_classes
from placeknit.llm.shingles import intersection_sizes, shingle_sets
from placeknit.llm.statements import NEAR_DUPLICATE_CLASSES_SQL
from tests.llm.brute_force import find_jaccard_clusters, find_jaccard_pairs, shingles
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_words,
    text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def test_sample_matches_brute_force(spark, sample, sample_dir, by_sql):
    expected = find_jaccard_clusters(sample("documents", "doc_id", "text"))
    assert any(links for *_, links in expected)
    assert_same_rows(collect_rows(near_duplicate_classes(spark, sample_dir)), expected)
    assert_same_rows(by_sql(NEAR_DUPLICATE_CLASSES_SQL), expected)


def test_tiling_skewed_clusters_preserves_all_edges(frame, large_cluster, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 16)
    edit_chain = [generate_words(2, 120)]
    for step in range(30):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, step))
    long_doc = generate_words(3, 60_000)
    texts = [
        *(
            text(apply_random_edits(generate_words(1, 150), seed % 4, seed))
            for seed in range(160)
        ),
        *map(
            text,
            [
                *edit_chain,
                long_doc,
                apply_random_edits(long_doc, 300, 0),
                long_doc[:30_000] + generate_words(4, 30_000),
            ],
        ),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        text(generate_words(1, 150)).upper().replace("SS", "ß").replace(" ", "\n "),
    ]
    docs = [((-1) ** i * i * 2**40, body) for i, body in enumerate(texts)]
    assert_same_rows(
        collect_rows(similarity_classes(frame(docs, DOCS_SCHEMA).repartition(5))),
        find_jaccard_clusters(docs),
    )


@pytest.fixture
def shipped(monkeypatch):
    """Reduce the block size and record how many texts each verification pass sends to its tiles."""
    counts = []
    original_tiles = jaccard_join._SimilaritySearch.tiles
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(
        jaccard_join._SimilaritySearch,
        "tiles",
        lambda *args: counts.append(args[1].count()) or original_tiles(*args),
    )
    return counts


def test_shared_boilerplate_produces_few_candidates(frame, shipped):
    bodies = [
        generate_words(0, 100) + generate_words(seed, 40) for seed in range(1, 600)
    ]
    docs = list(
        enumerate(
            map(
                text,
                [*bodies, *(apply_random_edits(body, 1, 0) for body in bodies[:5])],
            )
        )
    )
    assert_same_rows(
        collect_rows(similar_pairs(frame(docs, DOCS_SCHEMA))), find_jaccard_pairs(docs)
    )
    assert 10 <= sum(shipped) < len(docs)


def test_deduplication_skips_tiles_within_connected_component_and_preserves_clusters(
    frame, shipped
):
    edit_counts = [1] * 590 + [3, 4, 5, 6, 9] * 3
    docs = list(
        enumerate(
            text(apply_random_edits(generate_words(1, 150), count, seed))
            for seed, count in enumerate(edit_counts)
        )
    )
    cluster_ids = {cluster_id for _, cluster_id, _ in find_jaccard_clusters(docs)}
    assert sorted(
        row[0] for row in collect_rows(drop_near_duplicates(frame(docs, DOCS_SCHEMA)))
    ) == sorted(cluster_ids)
    assert len(cluster_ids) > 3 and sum(shipped) < 6 * len(docs)


def test_deduplication_with_too_many_ids_to_broadcast(
    frame, large_cluster, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 16)
    docs = [
        (
            seed,
            text(
                apply_random_edits(generate_words(max(seed, 40), 150), seed % 5, seed)
            ),
        )
        for seed in range(60)
    ]
    deduped = collect_rows(drop_near_duplicates(frame(docs, DOCS_SCHEMA)))
    assert sorted(doc_id for doc_id, _ in deduped) == sorted(
        {cluster_id for _, cluster_id, _ in find_jaccard_clusters(docs)}
    )


def test_threshold_is_inclusive_and_exact_duplicates_pair_only_with_first_copy(frame):
    words = generate_words(5, 104)
    docs = [
        (1, text(words)),
        (2, text(words[:84])),
        (3, text(words[:83])),
        (4, text(words)),
        (5, text(words)),
    ]
    assert_same_rows(
        collect_rows(similar_pairs(frame(docs, DOCS_SCHEMA))),
        [*find_jaccard_pairs(docs[:3]), (1, 4, 1.0), (1, 5, 1.0)],
    )
    assert [(a, b) for a, b, _ in find_jaccard_pairs(docs[:3])] == [(1, 2), (2, 3)]


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(frame):
    words = generate_words(6, 200)
    rows = [
        (7, text(words)),
        (7, text(words)),
        (9, text(apply_random_edits(words, 1, 0))),
    ]
    rows += [(None, "x"), (3, "b"), (3, "a"), (4, None)]
    docs_df = with_conflicting_columns(
        frame(rows, DOCS_SCHEMA), "class_id", "fingerprint", "first_copy"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        [row[:2] for row in collect_rows(deduped_df)],
        [(7, text(words)), (3, "b"), (4, None)],
    )


def test_empty_input(frame):
    assert collect_rows(similarity_classes(frame([], DOCS_SCHEMA))) == []


@pytest.mark.parametrize("own, foreign", [(20, 0), (0, 20), (10, 10)])
def test_prefixes_are_shortened_only_until_target_recall_is_met(own, foreign):
    forest = LshForest(target_recall=0.9, trees=8, depth=9)
    n_pairs = 3_000
    elements = (
        np.random.default_rng(0).integers(2**63, size=(n_pairs, 100)).view(np.uint64)
    )
    left_signatures, right_signatures = (
        forest.signatures(side.ravel(), np.arange(n_pairs + 1) * side.shape[1])
        for side in (
            elements[:, : 80 + own],
            np.delete(elements, slice(80, 100 - foreign), axis=1),
        )
    )
    prefix_lengths = forest.prefix_lengths(left_signatures, np.full(n_pairs, 80 + own))
    match_lengths = np.cumprod(left_signatures == right_signatures, axis=-1).sum(
        axis=-1
    )
    assert 0.885 < (match_lengths >= prefix_lengths).any(axis=1).mean() < 0.95
    assert len(Counter(prefix_lengths.sum(axis=1))) > 3


def test_rejects_unreachable_target_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest(threshold=0.2)


@settings(deadline=None)
@given(
    st.lists(st.text("abé \n\x00", max_size=40), min_size=1, max_size=6),
    st.integers(1, 3),
)
def test_shingle_hashes_preserve_set_and_intersection_sizes(texts, width):
    hashes, offsets = shingle_sets(pa.array(texts), width)
    hashed = [list(hashes[a:b]) for a, b in pairwise(offsets)]
    unhashed = [shingles(body, width) for body in texts]
    assert list(map(len, hashed)) == list(map(len, unhashed))
    for a, b in combinations(range(len(texts)), 2):
        assert len({*hashed[a]} & {*hashed[b]}) == len(unhashed[a] & unhashed[b])


def test_intersection_sizes_with_frequent_and_rare_elements():
    rng = np.random.default_rng(1)
    left, right = (
        [set(rng.zipf(1.3, 60).tolist()) for _ in range(count)] for count in (90, 70)
    )
    sizes = intersection_sizes(
        *(pa.array(map(sorted, side), pa.list_(pa.uint64())) for side in (left, right))
    )
    assert sizes.tolist() == [[len(a & b) for b in right] for a in left]
