import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from placeknit.llm.mixing import mix_sources, compute_sampling_rates
from placeknit.llm.queries import source_mixture
from tests.llm.brute_force import build_mixture as plain_mixture
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def test_sample_returns_whole_documents_in_shuffled_order(spark, sample, sample_dir):
    rows = collect_rows(source_mixture(spark, sample_dir))
    assert {row[:4] for row in rows} <= set(
        sample("documents", "doc_id", "source", "lang", "text")
    )
    assert 850 < len(rows) < 1_150
    assert [row[-1] for row in rows] == sorted(row[-1] for row in rows)
    assert abs(np.corrcoef([row[0] for row in rows], range(len(rows)))[0, 1]) < 0.1


def test_sample_matches_brute_force(spark, sample, sample_dir):
    actual = collect_rows(
        source_mixture(spark, sample_dir).select(
            "doc_id", "text", "source", "copy", "shuffle_key"
        )
    )
    assert actual == [
        (*row, *rest)
        for row, *rest in plain_mixture(sample("documents", "doc_id", "text", "source"))
    ]


def test_copy_counts_are_poisson_distributed_and_match_target_weights(
    frame, large_cluster
):
    sources = ["web"] * 20_000 + ["books"] * 4_000 + ["unwanted"] * 999 + [None]
    docs_df = frame(
        [(doc_id, None, source) for doc_id, source in enumerate(sources)], DOCS_SCHEMA
    )
    mixture_df = mix_sources(
        docs_df, {"web": 8, "books": 12, None: 5, "absent": 100}, size=F.lit(1)
    )
    rows = collect_rows(mixture_df.select("document.doc_id", "document.source", "copy"))

    assert Counter(row[1] for row in rows) == pytest.approx(
        {"web": 8_000, "books": 12_000, None: 5_000}, rel=0.05
    )
    copy_counts = Counter(row[0] for row in rows)
    assert sorted((row[0], row[2]) for row in rows) == [
        (doc_id, i)
        for doc_id in sorted(copy_counts)
        for i in range(copy_counts[doc_id])
    ]
    for doc_ids, rate in ((range(20_000), 0.4), (range(20_000, 24_000), 3.0)):
        observed = Counter(copy_counts[doc_id] for doc_id in doc_ids)
        for count in range(8):
            expected = (
                len(doc_ids) * math.exp(-rate) * rate**count / math.factorial(count)
            )
            assert abs(observed[count] - expected) <= 4 * math.sqrt(expected) + 1


def test_mixture_is_deterministic_per_seed_and_more_epochs_yield_superset(frame):
    rows = [(i, "x" * i, f"s{i % 3}") for i in range(100)]
    rows += [(None, None, None), (None, "long " * 100, "s0"), rows[5], (5, "", "s1")]
    docs_df = with_conflicting_columns(
        frame(rows, DOCS_SCHEMA), "copy", "rate", "document", "shuffle_key"
    )

    def collect_mixture(df, **options):
        return [
            (*row.document, row.copy) for row in mix_sources(df, **options).collect()
        ]

    baseline = collect_mixture(docs_df)
    assert {row[:-1] for row in baseline} <= set(collect_rows(docs_df))
    assert collect_mixture(docs_df.repartition(7)) == baseline
    assert (
        Counter(collect_mixture(docs_df, seed=1))
        != Counter(baseline)
        < Counter(collect_mixture(docs_df, epochs=2))
    )


def test_temperature_sampling_rates(frame):
    docs_df = frame(
        [(1, "é" * 49 + "x", "a"), (2, "x" * 898, None), (3, None, None)], DOCS_SCHEMA
    )
    assert_same_rows(
        collect_rows(compute_sampling_rates(docs_df)),
        [("a", 100, 0.25, 2.5), (None, 900, 0.75, 750 / 900)],
    )


def test_long_text_is_not_truncated(frame):
    mixture_df = mix_sources(frame([(1, "long " * 10**6, "a")], DOCS_SCHEMA), epochs=9)
    assert set(collect_rows(mixture_df.select(F.length("document.text")))) == {
        (5 * 10**6,)
    }


def test_empty_input_unmatched_sources_and_negative_weights(frame):
    assert mix_sources(frame([], DOCS_SCHEMA)).isEmpty()
    assert mix_sources(frame([(1, "x", "a")], DOCS_SCHEMA), {"b": 1}).isEmpty()
    with pytest.raises(ValueError):
        mix_sources(frame([], DOCS_SCHEMA), {"a": -1})
