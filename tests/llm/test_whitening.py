import math

import numpy as np
import pytest

from placeknit.llm.queries import whitened_embeddings
from placeknit.llm.whitening import whiten
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [math.nan, 0.0, 0.0],
    [0.0, -math.inf, 0.0],
    [1e200, 0.0, 0.0],
    [1.0, 2.0],
]


def whiten_with_svd(train_vectors, vectors, num_components):
    """Return the whitened vectors and explained variance ratios, using an SVD of the centered training vectors."""
    mean = np.mean(train_vectors, axis=0)
    _, singular_values, components = np.linalg.svd(
        train_vectors - mean, full_matrices=False
    )
    components *= np.sign(
        components[np.arange(len(components)), np.abs(components).argmax(axis=1)]
    )[:, None]
    whitened = (
        (vectors - mean)
        @ components[:num_components].T
        / singular_values[:num_components]
        * math.sqrt(len(train_vectors))
    )
    return whitened, singular_values[:num_components] ** 2 / np.sum(singular_values**2)


def assert_whitening_correct(result, rows, num_components):
    ids = [vec_id for vec_id, _ in rows]
    vectors = np.array(
        [[math.floor(64 * value) + 10**6 for value in vector] for _, vector in rows]
    )
    train_vectors = np.unique(vectors, axis=0)
    whitened, variance_ratios = whiten_with_svd(train_vectors, vectors, num_components)
    deviations = ((len(train_vectors) * vectors - train_vectors.sum(axis=0)) ** 2).sum(
        axis=1
    )
    actual = sorted(collect_rows(result))
    expected = [
        (vec_id, k + 1, len(train_vectors), deviation)
        for vec_id, deviation in zip(ids, deviations)
        for k in range(num_components)
    ]
    assert [row[:4] for row in actual] == expected
    assert [row[4] for row in actual] == pytest.approx(whitened.ravel(), abs=1e-7)
    assert [row[5] for row in actual] == pytest.approx(
        np.tile(variance_ratios, len(ids))
    )
    assert len({row[6] for row in actual}) == 1 and actual[0][6] < 1e-9


def test_sample_data_matches_svd_reference(spark, sample, sample_dir):
    result = whitened_embeddings(spark, sample_dir)
    assert result.schema.simpleString() == (
        "struct<vec_id:bigint,component:int,n:bigint,deviation:bigint,"
        "whitened:double,explained:double,identity_error:double>"
    )
    assert_whitening_correct(
        result, sorted(sample("embeddings", "vec_id", "embedding")), 16
    )


def test_fits_on_distinct_vectors_and_drops_invalid_vectors(
    spark, frame, large_cluster, tmp_path
):
    random_vectors = np.random.default_rng(0).normal(size=(60, 3)).tolist()
    rows = list(
        enumerate(
            [*random_vectors, *([5.001 + n / 10**5, 0.0, -0.001] for n in range(30))]
        )
    )
    frame(
        [*rows, *enumerate([*INVALID_VECTORS, [1e30] * 3], 100)], VECTORS_SCHEMA
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_whitening_correct(whitened_embeddings(spark, str(tmp_path)), rows, 3)


def test_count_weighted_fit_matches_fit_on_all_rows(frame):
    distinct_vectors = np.random.default_rng(1).normal(10**7, [1, 5, 0.1], (40, 3))
    vectors = np.repeat(distinct_vectors, np.arange(1, 41), axis=0)
    rows = [
        (None if n % 2 else 1, vector)
        for n, vector in enumerate([*vectors.tolist(), *INVALID_VECTORS])
    ]
    result = whiten(
        with_conflicting_columns(
            frame(rows, VECTORS_SCHEMA), "weight", "whitened"
        ).repartition(3),
        2,
        by_count=True,
    )
    ids, embeddings, whitened = zip(*collect_rows(result.rows))
    assert sorted(embeddings) == sorted(vectors.tolist()) and set(ids) == {None, 1}
    assert np.array(whitened) == pytest.approx(
        whiten_with_svd(vectors, np.array(embeddings), 2)[0], abs=1e-6
    )

    unseen_result = whiten(
        frame([(1, (distinct_vectors[0] + 1).tolist()), (2, [1.0])], VECTORS_SCHEMA),
        model=result.model,
    )
    expected, _ = whiten_with_svd(vectors, distinct_vectors[0] + 1, 2)
    assert collect_rows(unseen_result.rows.select("whitened")) == [
        (pytest.approx(expected, abs=1e-6),)
    ]


@pytest.mark.parametrize(
    "vectors, expected",
    [
        ([], []),
        ([None], []),
        ([[0.1, 0.7]] * 3, [[]] * 3),
        ([[0.0, 1.0], [-0.0, 1.0]], [[]] * 2),
        ([[0.0, 0.0, 7.0], [3.0, 4.0, 7.0]], [[-1.0], [1.0]]),
    ],
)
def test_drops_zero_variance_components(frame, vectors, expected):
    result = whiten(frame(enumerate(vectors), VECTORS_SCHEMA), by_count=True)
    assert [row[2] for row in sorted(collect_rows(result.rows))] == [
        pytest.approx(values) for values in expected
    ]
    assert result.identity_error < 1e-9


def test_empty_input_returns_no_rows(spark, frame, tmp_path):
    frame([], VECTORS_SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert collect_rows(whitened_embeddings(spark, str(tmp_path))) == []
