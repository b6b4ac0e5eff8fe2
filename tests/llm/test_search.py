import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from placeknit.llm import search
from placeknit.llm.best_position import ImpactLists, Leaders
from placeknit.llm.queries import benchmark_neighbours
from placeknit.llm.search import Bm25, ranked_search
from placeknit.llm.statements import BENCHMARK_NEIGHBOURS_SQL
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_words,
    text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

QUERIES_SCHEMA = "query_id bigint, text string"


def terms(body):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), body or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercased)


def brute_force_bm25(docs, queries, k=20, k1=12, b=25):
    """Score every document against every query and yield the top k matches per query."""
    term_freqs = {doc_id: tf for doc_id, body in docs if (tf := Counter(terms(body)))}
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)
    total_terms = sum(map(Counter.total, term_freqs.values()))

    def score(query_terms, tf):
        length_norm = 100 - b + b * tf.total() * len(term_freqs) // total_terms
        return sum(
            math.floor(
                1000 * math.log((2 * len(term_freqs) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
            for term in query_terms
            if term in tf
        )

    for query_id, body in queries:
        query_terms = terms(body)
        top_k = sorted(
            (-score(query_terms, tf), doc_id) for doc_id, tf in term_freqs.items()
        )[:k]
        yield from (
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score < 0
        )


class PostingListsSpy(ImpactLists):
    """Posting lists built from a document-term impact matrix. Records which documents are looked up."""

    def __init__(self, matrix):
        doc_indices, term_indices = np.nonzero(matrix)
        super().__init__(
            np.arange(len(matrix)),
            doc_indices,
            term_indices,
            matrix[doc_indices, term_indices],
            matrix.shape[1],
        )
        self.scored = []

    def look_up(self, doc_indices, term_indices):
        self.scored += doc_indices.tolist()
        return super().look_up(doc_indices, term_indices)


def test_sample_matches_brute_force(spark, sample, sample_dir, by_sql):
    expected = list(
        brute_force_bm25(
            sample("documents", "doc_id", "text"),
            sample("benchmark", "item_id", "text"),
        )
    )
    result_df = benchmark_neighbours(spark, sample_dir)
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(collect_rows(result_df), expected)
    assert_same_rows(by_sql(BENCHMARK_NEIGHBOURS_SQL), expected)


def test_edge_cases_and_ties_across_shards_and_query_blocks(
    frame, large_cluster, monkeypatch
):
    monkeypatch.setattr(search, "SHARD_POSTINGS", 40)
    monkeypatch.setattr(search, "QUERY_BLOCK_BYTES", 15_000)
    texts = [
        *(text(generate_words(seed, seed)) for seed in range(120)),
        *[text(generate_words(7, 30))] * 60,
        text(generate_words(1, 60_000)),
    ]
    docs = list(enumerate([*texts, *EDGE_CASE_TEXTS, "ÉCOLE École ECOLE_ecole"], -50))
    query_texts = [
        text(generate_words(7, 30)),
        text(generate_words(7, 2) * 3),
        text(generate_words(3, 2_000)),
        "unknown",
        "École ecole",
        *EDGE_CASE_TEXTS,
    ]
    queries = list(enumerate(query_texts))
    input_dfs = (
        with_conflicting_columns(
            frame([*rows * 2, (None, query_texts[0]), (0, "")], schema).repartition(3),
            "score",
            "terms",
        )
        for rows, schema in ((docs, DOCS_SCHEMA), (queries, QUERIES_SCHEMA))
    )
    assert_same_rows(
        collect_rows(ranked_search(*input_dfs, 7, Bm25(9, 40))),
        list(brute_force_bm25(docs, queries, 7, 9, 40)),
    )


@pytest.mark.parametrize(
    "docs, queries", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "?")])]
)
def test_input_without_terms_returns_no_results(frame, docs, queries):
    assert (
        collect_rows(
            ranked_search(frame(docs, DOCS_SCHEMA), frame(queries, QUERIES_SCHEMA))
        )
        == []
    )


@settings(deadline=None, database=None)
@given(
    arrays(np.int64, (30, 4), elements=st.integers(0, 4), fill=st.nothing()),
    arrays(np.int64, 4, elements=st.integers(0, 3)),
    st.integers(1, 6),
)
def test_early_termination_preserves_top_k_and_tie_breaking(matrix, weights, k):
    postings = PostingListsSpy(matrix)
    top_k = postings.improved(Leaders(k), np.arange(4), weights)
    assert (
        list(zip(-top_k.scores, top_k.doc_ids))
        == sorted(
            (-score, doc_id) for doc_id, score in enumerate(matrix @ weights) if score
        )[:k]
    )
    assert len(set(postings.scored)) == len(postings.scored)


def test_best_position_bound_terminates_search_earlier():
    # Each of the eight documents ranks first in one posting list and near the top of all the others.
    top_impacts = np.array([np.roll(np.arange(93, 101), shift) for shift in range(8)])
    postings = PostingListsSpy(np.vstack([top_impacts, np.full((500, 8), 90)]))
    top_k = postings.improved(Leaders(3), np.arange(8), np.ones(8, np.int64))
    # The entries read by sorted access, one per list, sum to 800. That upper bound alone would not allow early termination.
    assert top_k.scores.tolist() == [772] * 3 and postings.scored == list(range(8))
