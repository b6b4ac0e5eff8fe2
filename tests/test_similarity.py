"""Tests for similarity scoring and the candidate filtering that precedes it."""

import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from placeknit import indel_score
from placeknit.functions import positions, screening, similarity
from placeknit.functions.screening import SimilarityFilter
from placeknit.functions.segments import probe_keys, segment_keys
from placeknit.functions.similarity import TextBatch
from tests.awkward_tables import places, generate_text_variants
from tests.brute_force.values import lcs, score, naive_lcs
from tests.support import collect_rows

# Cover text lengths on both sides of the machine-word boundaries.
TEXTS = st.sampled_from([0, 1, 5, 20, 62, 63, 64, 126, 127, 200]).flatmap(
    lambda size: st.text("ab é😀\0", min_size=size, max_size=size + 2)
)


@given(st.lists(TEXTS, min_size=1, max_size=5, unique=True))
@settings(deadline=None, max_examples=40, database=None)
def test_scores_match_naive_lcs_reference(texts):
    a, b = np.array(list(product(range(len(texts)), repeat=2))).T
    for x, y, actual in zip(a, b, TextBatch(pa.array(texts)).scores(a, b)):
        assert lcs(texts[x], texts[y]) == naive_lcs(texts[x], texts[y])
        assert actual == score(texts[x], texts[y])


@pytest.mark.parametrize("threshold", [0, 60, 80, 82.5, 85, 95, 100])
@pytest.mark.parametrize(("blocks", "longest"), [(1, 30), (2, 90), (40, 20)])
def test_similarity_filter_has_no_false_negatives(threshold, blocks, longest):
    texts = generate_text_variants(blocks, 500, longest)
    indices = np.arange(len(texts))
    batches = SimilarityFilter(TextBatch(pa.array(texts)), threshold).accepted(
        indices, indices % blocks, indices, indices % blocks
    )
    all_pairs = (
        (i, j, score(texts[i], texts[j]))
        for i, j in product(indices, repeat=2)
        if (i - j) % blocks == 0
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        pair for pair in all_pairs if pair[2] >= threshold
    ]


def test_best_match_filter_keeps_all_ties():
    probes = generate_text_variants(1, 60, 80)
    targets = [*generate_text_variants(2, 400, 40), "abc" * 100]
    texts = sorted({*probes, *targets})
    left, right = (
        np.array([texts.index(text) for text in side]) for side in (probes, targets)
    )
    batches = SimilarityFilter(TextBatch(pa.array(texts)), 0, best=1).accepted(
        left, 0 * left, right, 0 * right
    )
    accepted_pairs = {pair for batch in batches for pair in zip(*batch)}
    for i, probe in enumerate(probes):
        scores = [score(probe, target) for target in targets]
        assert {
            (i, j, value) for j, value in enumerate(scores) if value == max(scores)
        } <= accepted_pairs
    assert len(accepted_pairs) < len(probes) * len(targets) / 2


@pytest.mark.parametrize("best", [1, 3])
def test_few_pairs_are_scored_in_hot_block_when_close_matches_exist(monkeypatch, best):
    texts = sorted(
        {
            text
            for seed in range(60)
            for text in generate_text_variants(seed, 60, 50)
            if len(text) > 15
        }
    )
    probes = np.arange(0, len(texts), 40)
    targets = np.arange(len(texts))
    text_batch = TextBatch(pa.array(texts))
    computed_scores = []
    for name in ("scores", "score_grid"):
        scorer = getattr(text_batch, name)
        monkeypatch.setattr(
            text_batch,
            name,
            lambda a, b, scorer=scorer: computed_scores.append(result := scorer(a, b))
            or result,
        )
    batches = SimilarityFilter(text_batch, 0, best).accepted(
        probes, 0 * probes, targets, 0 * targets, targets // 2
    )
    accepted_pairs = {pair for batch in batches for pair in zip(*batch)}
    assert sum(scores.size for scores in computed_scores) < 0.15 * len(probes) * len(
        targets
    )
    for i, probe in enumerate(probes):
        scores = [score(texts[probe], target) for target in texts]
        cutoff = sorted(max(scores[j : j + 2]) for j in targets[::2])[-best]
        assert {
            (i, j, value) for j, value in enumerate(scores) if value >= cutoff
        } <= accepted_pairs


@pytest.mark.parametrize(("threshold", "best"), [(0, 1), (60, 3)])
def test_fraction_of_pairs_scored_decreases_with_block_size(
    monkeypatch, threshold, best
):
    def measure_scored_fraction(size):
        text_batch = TextBatch(pa.array(probe_texts + target_texts[:size]))
        computed_scores = []
        probes, targets = np.split(
            np.arange(len(probe_texts) + size), [len(probe_texts)]
        )
        all_scores = text_batch.scores(
            probes.repeat(size), np.tile(targets, len(probes))
        ).reshape(-1, size)
        for name in ("scores", "score_grid"):
            scorer = getattr(text_batch, name)
            monkeypatch.setattr(
                text_batch,
                name,
                lambda a, b, scorer=scorer: computed_scores.append(
                    result := scorer(a, b)
                )
                or result,
            )
        batches = SimilarityFilter(text_batch, threshold, best).accepted(
            probes, 0 * probes, targets, 0 * targets
        )
        expected_mask = all_scores >= np.sort(all_scores)[:, [-best]].clip(
            min=threshold
        )
        assert set(zip(*np.nonzero(expected_mask))) <= {
            pair for i, j, _ in batches for pair in zip(i, j)
        }
        return sum(scores.size for scores in computed_scores) / all_scores.size

    probe_texts = places(1, 50)
    target_texts = places(2, 8_000)
    small, medium, large = map(measure_scored_fraction, (500, 2_000, 8_000))
    assert small > medium > large and large < 0.05


@given(st.lists(TEXTS, min_size=1, max_size=4, unique=True), st.integers(1, 9))
@settings(deadline=None, max_examples=30, database=None)
def test_strand_bounds_never_underestimate_score(texts, repeats):
    texts = [*texts, texts[0] * repeats]
    indices = np.arange(len(texts))
    upper_bounds = SimilarityFilter(TextBatch(pa.array(texts)), 0)._strand_bounds(
        indices, indices
    )
    assert all(
        upper_bounds[i, j] >= np.float64(score(texts[i], texts[j]))
        for i, j in product(indices, repeat=2)
    )


def test_known_scores(frame):
    cases = [
        ("alpha cafe", "alpah cafe", 90.0),
        ("alpha cafe", "alpha cafe inc", 2000 / 24),
        ("alpha cafe", "cafe alpha", 50.0),
        ("abcde", "abcdx", 80.0),
        ("a" * 17 + "bcd", "a" * 17 + "xyz", 85.0),
        ("😀", "😀😁", 200 / 3),
        ("ab" * 5000, "ba" * 5000, 99.99),
        ("", "", 100.0),
        ("", "a", 0.0),
        (None, "a", None),
    ]
    scored_df = frame(cases, "a string, b string, score double").withColumn(
        "score", indel_score(F.col("a"), F.col("b"))
    )
    assert collect_rows(scored_df) == cases


@pytest.mark.parametrize(
    ("threshold", "floor"),
    [(80, 80), (85, 85), (85, 92.5), (90, 90), (95, 95), (100, 100)],
)
def test_similar_texts_share_segment_key(frame, threshold, floor):
    # Unique characters and evenly spaced edits ensure that no segment is shared by chance.
    letters = "".join(map(chr, range(0x4E00, 0x4E00 + 120)))
    deletion_variants = (
        "".join(
            letter
            for position, letter in enumerate(letters[:size])
            if position % step != offset
        )
        for size, step, offset in product(
            (7, 23, 46, 92, 120), (4, 5, 7, 11, 20, 200), (0, 2)
        )
    )
    texts_df = frame(
        [(text,) for text in {*generate_text_variants(3, 300, 40), *deletion_variants}],
        "text string",
    )
    text_col = F.col("text")
    keyed_rows = collect_rows(
        texts_df.select(
            text_col,
            segment_keys(text_col, threshold),
            probe_keys(text_col, threshold, F.lit(floor)),
        )
    )
    for (a, index_keys, _), (b, _, lookup_keys) in product(keyed_rows, repeat=2):
        assert score(a, b) < floor or not set(index_keys).isdisjoint(lookup_keys), (
            a,
            b,
        )


@pytest.mark.parametrize("threshold", [80, 85, 92.5, 100])
def test_positional_filter_has_no_false_negatives_and_groups_pairs_by_probe(
    monkeypatch, threshold
):
    for name in ("_WIDE_WINDOW", "_INDEXED_ROWS", "_INDEXED_WINDOW"):
        monkeypatch.setattr(screening, name, 0)
    monkeypatch.setattr(positions, "_MOST_HELD_PAIRS", 500)
    # Placing all edits at the ends maximizes the positional shift of the remaining characters.
    letters = "".join(map(chr, range(0x4E00, 0x4E00 + 60)))
    shifted_texts = (
        letters[start:stop] for start in range(12) for stop in range(36, 50, 2)
    )
    texts = sorted(
        {
            *generate_text_variants(1, 120, 8),
            *generate_text_variants(2, 150, 60),
            *generate_text_variants(3, 100, 170),
            *shifted_texts,
        }
    )
    indices = np.arange(len(texts))
    batches = list(
        SimilarityFilter(TextBatch(pa.array(texts)), threshold).accepted(
            indices, 0 * indices, indices, 0 * indices
        )
    )
    all_pairs = (
        (i, j, score(texts[i], texts[j])) for i, j in product(indices, repeat=2)
    )
    expected = [pair for pair in all_pairs if pair[2] >= threshold]
    assert sorted(pair for batch in batches for pair in zip(*batch)) == expected
    assert sum(1 + np.count_nonzero(np.diff(i)) for i, _, _ in batches) == len(texts)


def test_large_block_avoids_pairwise_filtering(monkeypatch):
    monkeypatch.delattr(SimilarityFilter, "_close_by_bitmap")
    target_texts = [text for text in places(2, 20_000) if 30 <= len(text) <= 36][:6_000]
    misspelled_texts = [
        text[: n % 20] + text[n % 20 + 3 :] + "xyz"
        for n, text in enumerate(target_texts)
    ]
    left, right = np.split(np.arange(12_000), 2)
    batches = SimilarityFilter(
        TextBatch(pa.array(misspelled_texts + target_texts)), 85
    ).accepted(left, 0 * left, right, 0 * right)
    assert sum(np.count_nonzero(i == j) for i, j, _ in batches) == 6_000


def test_scores_are_correct_when_alphabet_exceeds_byte_range_during_encoding(
    monkeypatch,
):
    monkeypatch.setattr(similarity, "_SYMBOLS_AT_ONCE", 50)
    texts = [
        "".join(map(chr, range(start, start + 60))) for start in range(400, 0, -20)
    ]
    a, b = np.array(list(product(range(len(texts)), repeat=2))).T
    assert TextBatch(pa.array(texts)).scores(a, b).tolist() == [
        score(texts[x], texts[y]) for x, y in zip(a, b)
    ]


@pytest.mark.parametrize(("threshold", "best"), [(60, 3), (50, 1)])
def test_top_k_search_in_large_block_uses_bounded_memory(threshold, best):
    texts = pa.array(places(1, 128) + places(2, 60_000))
    probes, targets = np.split(np.arange(len(texts)), [128])
    tracemalloc.start()
    try:
        assert list(
            SimilarityFilter(TextBatch(texts), threshold, best).accepted(
                probes, 0 * probes, targets, 0 * targets
            )
        )
        assert tracemalloc.get_traced_memory()[1] < 70 * 2**20
    finally:
        tracemalloc.stop()


def test_positional_filter_generates_few_candidates_for_unrelated_places(monkeypatch):
    candidate_batches = []
    original_set_bits = positions._set_bits
    monkeypatch.setattr(
        positions,
        "_set_bits",
        lambda *args: candidate_batches.append(original_set_bits(*args))
        or candidate_batches[-1],
    )
    similarity_filter = SimilarityFilter(
        TextBatch(pa.array(places(1, 3_000) + places(2, 3_000))), 85
    )
    list(
        positions.find_positional_candidates(
            similarity_filter.texts,
            similarity_filter.bitmaps[0],
            *np.split(np.arange(6_000), 2),
            85,
        )
    )
    assert 0 < sum(map(len, candidate_batches)) < 0.003 * 3_000**2


def test_bit_plane_counts_are_exact():
    for num_planes in range(1, 16):
        planes = np.random.default_rng(num_planes).integers(
            0, 2**64, (num_planes, 512), np.uint64
        )
        bit_counts = np.unpackbits(planes.view(np.uint8), axis=1).sum(axis=0)
        for min_count in range(num_planes + 1):
            actual = positions._bits_set_at_least(
                list(planes.copy()), min_count, np.empty_like(planes[0])
            )
            assert (
                np.unpackbits(actual.view(np.uint8)) == (bit_counts >= min_count)
            ).all()
