"""Equi-joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeknit.operators.lineage import scratch_table_with_size, scratch_table
from placeknit.operators.tiling import TILE_COLUMN, plan_tiles, get_tile_rows
from placeknit.roles import column

BROADCAST_BYTES_SETTING = "spark.placeknit.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 8 * 2**20

# Cost of evaluating one pair in a join, relative to the cost of shuffling one row.
_PAIR_COST = 0.05
# Minimum size assumed for a broadcast row, regardless of how well it compresses.
_MIN_ROW_BYTES = 16
# Keys beyond this limit each hold less than 1 / _MAX_HOT_KEYS of the rows and are not salted.
_MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_PART = 64


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with hot keys salted on both sides. Inputs are read twice, so they should be cheap or materialized.

    A ``left`` join requires unique keys on the right. Otherwise a row could be returned both unmatched
    from one tile and matched from another.
    """
    tiling = plan_tiles(left, right, on, _PAIR_COST)
    join_keys = [*on, TILE_COLUMN]
    # Spark drops a constant tile column from the join keys, so partitioning by it would cause an extra shuffle.
    partition_keys = on if on and tiling.grids == [] else join_keys
    # Tiles are hash-partitioned, so use extra partitions to reduce collisions between the tiles of a hot key.
    num_partitions = tiling.partitions * (1 if tiling.grids == [] else 8)
    left, right = (
        tiling.assign(df, side, _hashable_columns(df)).repartition(
            num_partitions, *partition_keys
        )
        for side, df in (("left", left), ("right", right))
    )
    return left.join(right.hint("merge"), join_keys, how).drop(TILE_COLUMN)


class LookupTable:
    """A lookup table with few rows per key, for joining to data that may be heavily skewed.

    The table is materialized and measured first. It is broadcast if both its byte size and row count are small,
    and joined with salting otherwise. Adaptive query execution is not enough: it does not split a hot key when
    the other side of the join is aggregated by that key, which is the usual case here.
    """

    def __init__(self, table: DataFrame, key: Sequence[str]):
        broadcast_threshold = int(
            table.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        self.rows, size_bytes = scratch_table_with_size(table)
        self._key = list(key)
        self.is_small = (
            size_bytes <= broadcast_threshold
            and self.rows.count() * _MIN_ROW_BYTES <= broadcast_threshold
        )

    def attach(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the table. For a large table, ``rows`` is read twice, so its keys should be cheap or materialized."""
        if self.is_small:
            return rows.join(F.broadcast(self.rows), self._key, how)
        hot_keys = F.broadcast(_find_hot_keys(rows, self._key))
        num_salts = F.coalesce("_parts", F.lit(1))
        numeric_cols = [
            column(name)
            for name, dtype in rows.dtypes
            if dtype in ("int", "bigint", "double")
        ]
        left = rows.withColumn(
            "_salt", F.xxhash64(F.spark_partition_id(), *numeric_cols)
        ).join(hot_keys, self._key, "left")
        left = left.withColumn("_salt", F.pmod("_salt", num_salts)).drop("_parts")
        right = self.rows.join(hot_keys, self._key, "left").withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return left.join(
            right.drop("_parts").hint("merge"), [*self._key, "_salt"], how
        ).drop("_salt")


def look_up(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``table`` through a single-use :class:`LookupTable`."""
    return LookupTable(table, on).attach(rows, how)


def with_key_totals(
    rows: DataFrame, key: str, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add aggregate columns for each non-null key with a single shuffle. ``rows`` should be materialized.

    Regular keys use a window. The few hot keys are pre-aggregated and broadcast to avoid shuffling their rows.
    """
    window_exprs = {
        name: expr.over(Window.partitionBy(key)) for name, expr in aggregates.items()
    }
    hot_keys = _find_hot_keys(rows, [key])
    if hot_keys.isEmpty():
        return rows.withColumns(window_exprs)
    regular_rows, hot_rows = (
        rows.join(F.broadcast(hot_keys), key, how) for how in ("left_anti", "left_semi")
    )
    hot_aggregates = hot_rows.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    combined = regular_rows.withColumns(window_exprs).unionByName(
        hot_rows.join(F.broadcast(hot_aggregates), key)
    )
    return combined.select(*rows.columns, *aggregates)


def _find_hot_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the most frequent keys and their salt counts (``_parts``). Sampling is safe, as this only affects performance."""
    spark = rows.sparkSession
    rows_per_tile = get_tile_rows(spark)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample_fraction = min(1.0, _SAMPLED_ROWS_PER_PART / rows_per_tile)
    num_salts = F.least(
        F.ceil(F.count("*") / (sample_fraction * rows_per_tile)),
        F.lit(4 * shuffle_partitions),
    ).alias("_parts")
    salts_per_key = (
        rows.select(*key).sample(sample_fraction, seed=0).groupBy(*key).agg(num_salts)
    )
    return scratch_table(
        salts_per_key.filter(F.col("_parts") > 1)
        .orderBy(F.desc("_parts"))
        .limit(_MAX_HOT_KEYS)
    )


def _hashable_columns(rows: DataFrame) -> list[Column]:
    return [
        column(name)
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
