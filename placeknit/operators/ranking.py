"""Skew-resistant deduplication, top-N, sampling, row numbering and medians that avoid one task per group."""

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeknit.operators.joins import look_up
from placeknit.operators.lineage import checkpoint

# Number of low bits in which monotonically_increasing_id stores a row's offset within its partition.
_ROW_OFFSET_BITS = 33


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], *aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, along with any additional per-key aggregates.

    Implemented as an aggregation, so a hot key is reduced to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    first_df = df.groupBy(*keys).agg(
        F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_first"), *aggs
    )
    return first_df.select(*keys, "_first.*", *first_df.columns[len(keys) + 1 :])


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    count: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``count`` rows per key by ``order_by``, ranked from 1.

    For counts up to 1000, Spark applies the limit in every task before the shuffle.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= count)


def sample_per_key(df: DataFrame, key: str, id_col: str, sample_size: int) -> DataFrame:
    """Return a deterministic uniform sample per key, with the key's total row count in ``n_rows``.

    Selects the rows with the lowest hashes. Rows are prefiltered by hash before ranking, so a hot key
    sends little more than its sample to one task. The margin of 12 standard deviations keeps the
    probability of an undersized sample below 1e-30.
    """
    keyed_df = df.withColumn("_key", F.struct(key))
    counted_df = look_up(
        keyed_df, keyed_df.groupBy("_key").agg(F.count("*").alias("n_rows")), ["_key"]
    )
    normalized_hash = F.xxhash64(id_col) / 2.0**64 + 0.5
    prefiltered_df = counted_df.filter(
        normalized_hash * F.col("n_rows") <= (math.sqrt(sample_size) + 12) ** 2
    )
    return top_per_key(
        prefiltered_df, [key], [normalized_hash, id_col], sample_size
    ).select(*df.columns, "n_rows")


def with_row_ids(df: DataFrame, output_col: str) -> DataFrame:
    """Add unique row IDs, checkpointed so they stay stable across downstream reads and task retries."""
    return checkpoint(df.withColumn(output_col, F.monotonically_increasing_id()))


def with_row_number(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add consecutive row numbers from 1 using a distributed sort. An empty ``order_by`` keeps the current order.

    Only one count per partition is collected to the driver, to compute the partition offsets.
    """
    sorted_df = with_row_ids(df.orderBy(*order_by) if order_by else df, output_col)
    partition_id = F.shiftright(output_col, _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset = F.lit(np.fromiter(offsets, np.int64))[partition_id]
    return sorted_df.withColumn(
        output_col, offset + F.col(output_col).bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    )


def with_rank(df: DataFrame, key: str, order_by: Sequence[str | Column]) -> DataFrame:
    """Add a zero-based ``rank`` within each non-null key, and the key's row count as ``n_rows``.

    Unlike a window function, this spreads hot keys across partitions.
    """
    numbered_df = with_row_number(df, [key, *order_by], "rank")
    key_ranges = numbered_df.groupBy(key).agg(
        F.min("rank").alias("_start"), F.count("*").alias("n_rows")
    )
    return (
        look_up(numbered_df, key_ranges, [key])
        .withColumn("rank", F.col("rank") - F.col("_start"))
        .drop("_start")
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact ``median`` and count (``n_values``) of the non-null values per key.

    Spark's built-in ``median`` holds an entire group in one task's memory. This instead numbers all
    values with a single distributed sort and joins on the one or two middle positions of each key.
    """
    numbered_df = with_row_number(
        df.select(*keys, value_col).filter(F.col(value_col).isNotNull()),
        [*keys, value_col],
        "position",
    )
    key_ranges = numbered_df.groupBy(*keys).agg(
        F.min("position").alias("start"), F.count("*").alias("n_values")
    )
    middle_positions = F.array(
        *(
            F.col("start") + F.shiftright(F.col("n_values") - offset, 1)
            for offset in (1, 0)
        )
    )
    positions_df = key_ranges.select(
        "n_values", F.explode(middle_positions).alias("position")
    )
    return (
        positions_df.join(numbered_df, "position")
        .groupBy(*keys, "n_values")
        .agg(F.avg(value_col).alias("median"))
    )
