"""PCA whitening of embeddings, based on the covariance of the distinct vectors.

Vectors are deduplicated first, so even one shared by a third of the rows is multiplied only once. The fit weights
each distinct vector by its row count or uniformly. Each task centers its vectors and accumulates one weighted scatter
matrix, and Spark sums these matrices row by row. Only that sum, whose size depends on the dimension alone, is
decomposed on the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeknit.llm.batches import list_array
from placeknit.operators.joins import LookupTable
from placeknit.operators.lineage import scratch_table

# Larger values are treated as infinite because their sum of squares could overflow.
MAX_ABS_VALUE = 1e140
# Components with less than this fraction of the largest variance are dropped as rounding error.
_MIN_VARIANCE = 1e-11
_MAX_CELLS_PER_BATCH = 2**20


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform.

    The rows of ``components`` are unit vectors in descending order of ``variances``, each signed so that its
    largest-magnitude entry is positive.
    """

    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    """Explained variance ratio of each component, relative to the total variance in all dimensions."""

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.components.T / np.sqrt(self.variances)


@dataclass(frozen=True)
class WhiteningResult:
    """The result of :func:`whiten`."""

    rows: DataFrame
    """``vec_id``, ``embedding`` and ``whitened``, which has one value per component."""
    distinct: DataFrame
    """Each distinct ``embedding`` and the ``weight`` used for it when fitting."""
    model: WhiteningModel
    identity_error: float
    """Maximum absolute difference between the measured weighted covariance of ``whitened`` and the identity matrix."""


def whiten(
    embeddings: DataFrame,
    n_components: int | None = None,
    by_count: bool = False,
    model: WhiteningModel | None = None,
) -> WhiteningResult:
    """Project each ``embedding`` onto the top ``n_components`` principal axes (default all), scaled to unit variance.

    With ``by_count``, each distinct vector is weighted by its row count; otherwise its weight is 1. A previously
    fitted ``model`` is applied without refitting. Zero-variance directions are dropped, so a single distinct vector
    yields no components. Axes with equal variance have arbitrary orientation.

    Rows are dropped if their vector is null or empty, contains a null, a NaN or a magnitude above ``MAX_ABS_VALUE``,
    or does not match the model's dimension. Fitting uses the most common length, with ties going to the longest. Null
    and duplicate ``vec_id`` values pass through, other columns are ignored, and empty input returns no rows.
    """
    if n_components is not None and n_components < 1:
        raise ValueError("at least one component must be asked for")
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) <= MAX_ABS_VALUE)
    valid_rows = embeddings.select("vec_id", vector).filter(
        is_finite & (F.size(vector) > 0)
    )
    vector_counts = scratch_table(
        valid_rows.groupBy(vector).agg(F.count("*").alias("n_rows"))
    )

    dimension = len(model.mean) if model else _most_common_length(vector_counts)
    weight = (F.col("n_rows") if by_count else F.lit(1)).cast("double").alias("weight")
    distinct = vector_counts.filter(F.size(vector) == dimension).select(vector, weight)
    model = model or _fit_principal_axes(
        *compute_weighted_moments(distinct), n_components
    )

    keyed = distinct.withColumn("key", _key(vector))
    schema = "weight double, key array<bigint>, whitened array<double>"
    whitened_lookup = LookupTable(
        keyed.mapInArrow(partial(_transform, model), schema), ["key"]
    )
    _, covariance = compute_weighted_moments(
        whitened_lookup.rows.select("whitened", "weight")
    )
    error = np.abs(covariance - np.eye(len(covariance))).max(initial=0.0)
    rows = whitened_lookup.attach(valid_rows.withColumn("key", _key(vector))).select(
        "vec_id", vector, "whitened"
    )
    return WhiteningResult(rows, distinct, model, float(error))


def compute_weighted_moments(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted mean and covariance, normalized by total weight, of a materialized (vector, weight) table."""
    vectors = vectors.toDF("vector", "weight")
    entries = vectors.select("weight", F.posexplode("vector").alias("place", "entry"))
    sums = sorted(
        entries.groupBy("place")
        .agg(F.sum(F.col("weight") * F.col("entry")), F.sum("weight"))
        .collect()
    )
    if not sums:
        return np.empty(0), np.empty((0, 0))
    mean = np.array([total / weight for _, total, weight in sums])
    schema = "place bigint, products array<double>"
    scatter_rows = (
        vectors.mapInArrow(partial(_compute_centered_products, mean), schema)
        .groupBy("place")
        .applyInArrow(_sum_products, schema)
    )
    return (
        mean,
        _to_matrix(scatter_rows.toArrow().sort_by("place")["products"].combine_chunks())
        / sums[0][2],
    )


def _most_common_length(vector_counts: DataFrame) -> int:
    length_counts = vector_counts.groupBy(F.size("embedding").alias("length")).agg(
        F.sum("n_rows").alias("n_rows")
    )
    return (
        length_counts.agg(F.max(F.struct("n_rows", "length"))["length"]).first()[0] or 0
    )


def _key(vector: Column) -> Column:
    """Hash a vector to the 128-bit key used to join its result back to the input rows."""
    return F.array(*(F.xxhash64(F.lit(seed), vector) for seed in range(2)))


def _fit_principal_axes(
    mean: np.ndarray, covariance: np.ndarray, n_components: int | None
) -> WhiteningModel:
    variances, axes = np.linalg.eigh(covariance)
    selected = np.flatnonzero(variances > _MIN_VARIANCE * variances.max(initial=0))[
        ::-1
    ][:n_components]
    # Rounding error in the mean gives even identical vectors a tiny nonzero variance.
    selected = selected[variances[selected] > np.square(np.spacing(mean)).sum()]
    signs = np.array(
        [np.sign(axes[np.abs(axes[:, axis]).argmax(), axis]) for axis in selected]
    )
    return WhiteningModel(
        mean,
        (axes[:, selected] * signs).T,
        variances[selected],
        variances[selected] / np.trace(covariance),
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)


def _slice_batches(
    batches: Iterator[pa.RecordBatch], dimension: int
) -> Iterator[pa.RecordBatch]:
    step = 1 + _MAX_CELLS_PER_BATCH // max(dimension, 1)
    return (
        batch.slice(start, step)
        for batch in batches
        for start in range(0, batch.num_rows, step)
    )


def _compute_centered_products(
    mean: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    products = np.zeros((len(mean), len(mean)))
    indices = np.arange(len(mean) + 1)
    for batch in _slice_batches(batches, len(mean)):
        centered = _to_matrix(batch["vector"]) - mean
        products += (centered.T * batch["weight"].to_numpy()) @ centered
    yield pa.record_batch(
        {
            "place": indices[:-1],
            "products": list_array(indices * len(mean), products.ravel()),
        }
    )


def _sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0.0
    for batch in batches:
        total += _to_matrix(batch["products"]).sum(axis=0)
    yield pa.record_batch({"place": batch["place"][:1], "products": [total]})


def _transform(
    model: WhiteningModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches, len(model.mean)):
        values = model.apply(_to_matrix(batch["embedding"]))
        whitened = list_array(
            np.arange(len(values) + 1) * values.shape[1], values.ravel()
        )
        yield batch.drop_columns("embedding").append_column("whitened", whitened)
