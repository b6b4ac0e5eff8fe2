"""Co-partition two tables by blocking key into tiles of bounded size and balanced cost.

Adaptive query execution measures skew in bytes, but the cost of comparing a block grows with the
product of its left and right row counts. Blocks are therefore counted first. A large or expensive
block is salted on both sides into a grid of tiles, so that each left-right pair lands in exactly
one tile. Other blocks are neither split nor replicated.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placeknit.operators.lineage import (
    checkpoint,
    removing_shuffle_files,
    scratch_table,
)
from placeknit.roles import column

TILE_ROWS_SETTING = "spark.placeknit.tileRows"
DEFAULT_TILE_ROWS = 65_536
TILE_COLUMN = "_tile"

# Tile grids are inlined in the plan for a few blocks, broadcast for many, and otherwise joined from storage.
MAX_INLINE_BLOCKS = 32
MAX_BROADCAST_BLOCKS = 200_000
# A block that costs no more than shuffling this many rows is never split.
_SMALL_BLOCK_COST = 1_000
# Minimum cost that justifies launching a task.
_SMALL_TASK_COST = 8_000
# Approximate number of rows from small blocks batched into one Python call, regardless of table size.
BUCKET_ROWS = 32_768
# Shuffle about this many scaled-up tiles per core at a time, since replication grows quadratically with row count.
TILES_PER_WAVE = 8

TileFunction = Callable[
    [pa.Table, pa.Table], Iterator[Sequence[pa.Array | pa.ChunkedArray]]
]


@dataclass(frozen=True)
class Tiling:
    """Plan for splitting the blocks of two tables into tiles. Created by :func:`plan_tiles`."""

    block: tuple[str, ...]
    grids: list[Row] | DataFrame
    """The hash and the left and right split counts of each split block; a list if there are only a few."""
    wanted: DataFrame | None
    """Semi-join filter of the blocks that have left rows. Set only if most input is right rows of other blocks."""
    splits_right: bool
    """Whether some left rows are replicated across tiles, so their results must be merged."""
    buckets: int
    partitions: int
    slice_rows: int
    """Maximum number of left rows compared at a time in Python."""
    waves: int
    """Number of bucket ranges processed in sequence, each after the previous range's shuffle files are removed."""

    def assign(
        self,
        rows: DataFrame,
        side: Literal["left", "right"],
        salt: Sequence[str | Column],
    ) -> DataFrame:
        """Add the tile ID. Rows are split by ``salt`` on their own side and replicated to each split of the other."""
        keyed = rows.withColumn("_block", _block_hash(self.block))
        if side == "right" and self.wanted is not None:
            keyed = keyed.join(self.wanted, "_block", "left_semi")
        if isinstance(self.grids, DataFrame):
            keyed = keyed.join(self.grids, "_block", "left")
        elif self.grids:
            cases = " ".join(
                f"WHEN {block}L THEN array({left}L, {right}L)"
                for block, (left, right) in self.grids
            )
            keyed = keyed.withColumn("_parts", F.expr(f"CASE _block {cases} END"))
        else:
            return keyed.select(
                *map(column, rows.columns), F.lit(0).cast("long").alias(TILE_COLUMN)
            )

        left_splits, right_splits = (
            F.coalesce(F.get("_parts", i), F.lit(1)) for i in (0, 1)
        )
        own_splits, other_splits = (
            (left_splits, right_splits)
            if side == "left"
            else (right_splits, left_splits)
        )
        salt_index = F.pmod(F.xxhash64(*salt), own_splits)
        replica_index = F.col("_other")
        left_index, right_index = (
            (salt_index, replica_index)
            if side == "left"
            else (replica_index, salt_index)
        )
        replicated = keyed.withColumn(
            "_other", F.explode(F.sequence(F.lit(0), other_splits - 1))
        )
        return replicated.select(
            *map(column, rows.columns),
            (left_index * right_splits + right_index).alias(TILE_COLUMN),
        )

    def apply(
        self, left: DataFrame, right: DataFrame, func: TileFunction, schema: StructType
    ) -> DataFrame:
        """Shuffle both tiled sides once and stream the columns that ``func`` yields for each bucket.

        A bucket holds many complete tiles, which avoids one Python call per block. The tiles of a
        block go to consecutive buckets. Only a bucket's right rows are held in memory. Its left rows
        are streamed, so each call to ``func`` receives one slice of left rows and all the right rows.
        """
        num_buckets = F.lit(self.buckets)
        bucket = (
            F.pmod(
                F.pmod(_block_hash(self.block), num_buckets) + F.col(TILE_COLUMN),
                num_buckets,
            )
            .cast("int")
            .alias("bucket")
        )
        combined = left.select(bucket, F.struct("*").alias("left")).unionByName(
            right.select(bucket, F.struct("*").alias("right")), allowMissingColumns=True
        )
        schema, slice_rows = schema.toNullable(), self.slice_rows
        arrow_schema = to_arrow_schema(schema)

        def compare_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for sides in _slice_bucket(batches, slice_rows):
                _release_unused_memory()
                for columns in func(*sides):
                    yield from pa.table(list(columns), names=arrow_schema.names).cast(
                        arrow_schema
                    ).to_batches()

        def compare_buckets(rows: DataFrame) -> DataFrame:
            repartitioned = rows.repartitionById(self.partitions, "bucket")
            right_first = repartitioned.sortWithinPartitions(
                "bucket", F.col("right").isNull()
            )
            return right_first.groupBy("bucket").applyInArrow(compare_tiles, schema)

        if self.waves == 1:
            return compare_buckets(combined)
        wave_id = F.floor(F.col("bucket").cast("long") * self.waves / self.buckets)
        with removing_shuffle_files(combined.sparkSession):
            wave_results = [
                scratch_table(compare_buckets(combined.where(wave_id == i)))
                for i in range(self.waves)
            ]
        return reduce(DataFrame.union, wave_results)


def get_tile_rows(spark: SparkSession) -> int:
    """Return the approximate row limit for each side of a tile."""
    return int(spark.conf.get(TILE_ROWS_SETTING, str(DEFAULT_TILE_ROWS)))


def plan_tiles(
    left: DataFrame,
    right: DataFrame,
    block: Sequence[str],
    pair_cost: float,
    scale: int = 1,
) -> Tiling:
    """Count rows per block, reading only the blocking key columns, and decide which blocks to split.

    ``pair_cost`` is the cost of comparing two rows, relative to the cost of shuffling one row.
    ``scale`` multiplies the tile row limit. Scaled-up tiles are processed in waves, each of which rescans both sides.
    """
    if block and left.select(*block).dtypes != right.select(*block).dtypes:
        raise TypeError(
            f"the columns {list(block)} need the same types on both sides, or their hashes would differ"
        )
    spark = left.sparkSession
    limit = scale * get_tile_rows(spark)
    cores = spark.sparkContext.defaultParallelism
    left_blocks, right_blocks = (
        side.select(_block_hash(block).alias("_block")) for side in (left, right)
    )
    block_sizes, totals, can_broadcast = _materialize_with_totals(
        _compute_block_sizes(left_blocks, right_blocks, limit, pair_cost)
    )

    num_tasks = min(
        cores, math.ceil((totals["work"] + totals["shuffled"] + 1) / _SMALL_TASK_COST)
    )
    num_buckets = num_tasks * math.ceil(
        (totals["shuffled"] + 1) / (min(2 * limit, scale * BUCKET_ROWS) * num_tasks)
    )
    should_prune_right = totals["idle"] > max(limit, totals["shuffled"] / 2)
    return Tiling(
        block=tuple(block),
        grids=_collect_or_broadcast(
            _plan_grids(
                block_sizes, limit, (totals["work"] + 1) / (4 * cores), num_buckets
            ),
            can_broadcast,
        ),
        wanted=checkpoint(left_blocks.distinct()) if should_prune_right else None,
        splits_right=bool(totals["oversize"]),
        buckets=num_buckets,
        partitions=min(
            num_buckets,
            scale * max(4 * cores, int(spark.conf.get("spark.sql.shuffle.partitions"))),
        ),
        slice_rows=math.ceil(scale * limit / 2),
        waves=(
            math.ceil((totals["shuffled"] + 1) / (TILES_PER_WAVE * cores * 2 * limit))
            if scale > 1
            else 1
        ),
    )


def assign_group_ids(
    tables: Sequence[pa.Table], columns: Sequence[str]
) -> list[np.ndarray]:
    """Assign one group ID to the rows of a bucket that share a tile and ``columns`` values; -1 if any is null."""
    end_offsets = np.cumsum([table.num_rows for table in tables])
    group_ids = np.zeros(end_offsets[-1], np.int64)
    for name in (TILE_COLUMN, *columns):
        encoded = pa.concat_arrays(
            [table[name].combine_chunks() for table in tables]
        ).dictionary_encode()
        codes = encoded.indices.fill_null(-1).to_numpy()
        combined = pa.array(
            group_ids * len(encoded.dictionary) + codes,
            mask=(group_ids < 0) | (codes < 0),
        )
        group_ids = (
            combined.dictionary_encode()
            .indices.fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
    return np.split(group_ids, end_offsets[:-1])


def _slice_bucket(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[list[pa.Table]]:
    """Yield slices of up to ``size`` left rows, each with all the bucket's right rows, which must arrive first."""
    left, right, has_yielded = [], [], False

    def next_slice() -> list[pa.Table]:
        left_rows, right_rows = (
            pa.concat_arrays(side) if len(side) > 1 else side[0]
            for side in (left, right)
        )
        left[:], right[:] = [left_rows[size:]], [right_rows]
        return [
            pa.Table.from_struct_array(side) for side in (left_rows[:size], right_rows)
        ]

    for batch in batches:
        if not right or batch["right"].null_count < len(batch):
            if has_yielded:
                raise RuntimeError(
                    "right rows arrived after left rows of their bucket had been compared"
                )
            right.append(batch["right"].drop_null())
        left.append(batch["left"].drop_null())
        while sum(map(len, left)) > size:
            has_yielded = True
            yield next_slice()
    yield next_slice()


def _release_unused_memory() -> None:
    """Return freed memory to the OS. Arrow and NumPy use separate allocators and cannot reuse each other's memory."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _block_hash(block: Sequence[str]) -> Column:
    """Hash the blocking key for counting and routing. Collisions are harmless: the blocks just share tiles."""
    return F.xxhash64(F.lit(0), *block)


def _compute_block_sizes(
    left_blocks: DataFrame, right_blocks: DataFrame, limit: int, pair_cost: float
) -> DataFrame:
    """Return one row of size statistics per large block, plus one with a null hash aggregating all small blocks."""
    is_left = F.col("is_left")
    left_rows = F.col("left_rows")
    right_rows = F.col("right_rows")
    combined = left_blocks.withColumn("is_left", F.lit(True)).union(
        right_blocks.withColumn("is_left", F.lit(False))
    )
    counts = combined.groupBy("_block").agg(
        F.count_if(is_left).cast("double").alias("left_rows"),
        F.count_if(~is_left).cast("double").alias("right_rows"),
    )
    cost = left_rows * (1 + right_rows * pair_cost)
    is_large = cost + right_rows > min(_SMALL_BLOCK_COST, limit)
    return counts.groupBy(F.when(is_large, F.col("_block")).alias("_block")).agg(
        F.sum(left_rows).alias("left_rows"),
        F.sum(right_rows).alias("right_rows"),
        F.sum(cost).alias("work"),
        F.sum(
            left_rows * _parts(right_rows / limit)
            + right_rows * _parts(left_rows / limit)
        ).alias("shuffled"),
        F.sum(F.when(left_rows == 0, right_rows).otherwise(0)).alias("idle"),
        F.count_if(right_rows > limit).alias("oversize"),
    )


def _materialize_with_totals(
    block_sizes: DataFrame,
) -> tuple[DataFrame, dict[str, float], bool]:
    """Return the materialized block sizes, their column totals, and whether they are small enough to broadcast."""
    metric_cols = block_sizes.drop("_block").columns
    collected = block_sizes.limit(MAX_BROADCAST_BLOCKS + 1).toArrow()
    can_broadcast = collected.num_rows <= MAX_BROADCAST_BLOCKS
    if can_broadcast:
        block_sizes = block_sizes.sparkSession.createDataFrame(collected)
    else:
        block_sizes = checkpoint(block_sizes)
        collected = block_sizes.agg(
            *(F.sum(name).alias(name) for name in metric_cols)
        ).toArrow()
    return (
        block_sizes,
        {name: float(collected[name].to_numpy().sum()) for name in metric_cols},
        can_broadcast,
    )


def _plan_grids(
    block_sizes: DataFrame, limit: int, target_tile_cost: float, buckets: int
) -> DataFrame:
    """Split blocks until tiles fit ``limit``, then further towards ``target_tile_cost`` while replication is cheap."""
    num_tiles = F.least(
        F.col("work") / F.greatest(F.lit(target_tile_cost), F.col("right_rows")),
        F.lit(buckets),
    )
    right_splits = _parts(F.col("right_rows") / limit)
    left_splits = _parts(
        F.greatest(F.col("left_rows") / limit, num_tiles / right_splits)
    )
    split_blocks = block_sizes.where(
        F.col("_block").isNotNull() & (left_splits * right_splits > 1)
    )
    return split_blocks.select(
        "_block", F.array(left_splits, right_splits).alias("_parts")
    )


def _collect_or_broadcast(
    grids: DataFrame, can_broadcast: bool
) -> list[Row] | DataFrame:
    collected = grids.take(MAX_INLINE_BLOCKS + 1)
    if len(collected) <= MAX_INLINE_BLOCKS:
        return collected
    return F.broadcast(grids) if can_broadcast else grids


def _parts(ratio: Column) -> Column:
    return F.greatest(F.ceil(ratio), F.lit(1))
