"""Spatial joins: radius and nearest-neighbour search.

Space is partitioned into a grid of cubes. Each target is replicated to every cube within the search
radius, so a probe only needs to search its own cube. Chord distance never exceeds surface distance,
so the grid misses no pairs, and the exact great-circle distance determines the final result.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placeknit.functions.arrays import batch_by_size
from placeknit.functions.geo import EARTH_RADIUS_M, to_cartesian, distance_m
from placeknit.operators.cascade import GEO_CELL, BEST_MATCH_COLUMNS
from placeknit.operators.lineage import checkpoint
from placeknit.operators.ranking import first_per_key
from placeknit.operators.similarity_join import (
    PairCondition,
    Tier,
    find_best_matches_per_tier,
)
from placeknit.operators.tiling import TILE_COLUMN, assign_group_ids, plan_tiles

AXES = ("x", "y", "z")
SAME_SITE_RADIUS_M = 150.0

# Ratio of cube side to search radius. At this ratio, a target is assigned to two cubes on average.
_CUBE_SIDE_FACTOR = 8
# Distances are compared in whole millimetres, so targets within this margin of the nearest may tie with it.
_TIE_MARGIN_M = 0.002
_MAX_DISTANCES_PER_BATCH = 32_768


def with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``point`` and add the Cartesian coordinates ``x``, ``y`` and ``z``."""
    return df.filter(F.col("point").isNotNull()).withColumns(
        to_cartesian(F.col("point"))
    )


def explode_to_cubes(
    df: DataFrame, side_m: float, reach_m: float = 0.0, name: str = "cube"
) -> DataFrame:
    """Replicate each row to every cube within ``reach_m`` of its Cartesian coordinates; by default, only its own."""
    side_m, index_cols = max(side_m, 8.0), [f"_{axis}_step" for axis in AXES]
    for axis, index_col in zip(AXES, index_cols):
        if reach_m:
            low, high = (
                F.floor((F.col(axis) + sign * (reach_m + _TIE_MARGIN_M)) / side_m)
                for sign in (-1, 1)
            )
            df = df.withColumn(index_col, F.explode(F.sequence(low, high)))
        else:
            df = df.withColumn(index_col, F.floor(F.col(axis) / side_m))
    # With a side of at least 8 metres, each of the three grid indices fits in 21 bits.
    x, y, z = map(F.col, index_cols)
    return df.withColumn(name, (x * 2**21 + y) * 2**21 + z).drop(*index_cols)


def match_within_radius(
    incoming: DataFrame,
    candidates: DataFrame,
    radius_m: float = SAME_SITE_RADIUS_M,
    threshold: float = GEO_CELL.threshold,
) -> DataFrame:
    """Match each incoming row to the most similarly named candidate within ``radius_m``, regardless of ZIP or cell."""
    side_m = radius_m * _CUBE_SIDE_FACTOR
    probes = explode_to_cubes(
        with_cartesian_coordinates(incoming.select("row_id", "name", "point")), side_m
    )
    targets = explode_to_cubes(
        with_cartesian_coordinates(
            candidates.select(*BEST_MATCH_COLUMNS, "name", "point")
        ),
        side_m,
        radius_m,
    )
    chord_m = 2 * EARTH_RADIUS_M * math.sin(min(radius_m / EARTH_RADIUS_M, math.pi) / 2)
    tier = Tier(
        "radius",
        "name",
        threshold,
        ("cube",),
        PairCondition(AXES, AXES, partial(_is_within_chord, chord_m)),
    )
    targets = targets.withColumnRenamed("point", "master_point")
    best_matches = find_best_matches_per_tier(
        probes, targets, [tier], ["row_id"], [*BEST_MATCH_COLUMNS, "master_point"]
    )
    distance = distance_m(F.col("point"), F.col("master_point"))
    return best_matches.select(
        "row_id", *BEST_MATCH_COLUMNS, "match_score", distance.alias("distance_m")
    )


def join_nearest(
    probes: DataFrame,
    targets: DataFrame,
    key: str,
    order_by: str,
    reach_m: float = math.inf,
) -> DataFrame:
    """Join each probe that has a ``point`` to its nearest target, adding the target's columns and ``distance_m``.

    These are null if no target is within ``reach_m``. Ties are broken by the lowest ``order_by``. Without
    ``reach_m``, all targets form one block, which suits a lookup table; set it for many millions of targets.
    """
    probes = with_cartesian_coordinates(probes)
    unique_targets = checkpoint(
        first_per_key(with_cartesian_coordinates(targets), ["point"], [order_by])
    )
    if math.isinf(reach_m):
        return join_nearest_in_block(
            probes, unique_targets, [], [key], order_by, reach_m
        )
    side_m = reach_m * _CUBE_SIDE_FACTOR
    probes = explode_to_cubes(probes, side_m)
    unique_targets = explode_to_cubes(unique_targets, side_m, reach_m)
    return join_nearest_in_block(
        probes, unique_targets, ["cube"], [key], order_by, reach_m
    ).drop("cube")


def join_nearest_in_block(
    probes: DataFrame,
    targets: DataFrame,
    block: Sequence[str],
    keys: Sequence[str],
    order_by: str,
    reach_m: float,
) -> DataFrame:
    """Like :func:`join_nearest`, but only search within the same ``block``. Both sides need Cartesian coordinates."""
    carry = [name for name in targets.columns if name not in (*block, *AXES, "point")]
    targets = targets.select(*block, *AXES, F.struct("point", *carry).alias("target"))
    tiling = plan_tiles(probes, targets, block, pair_cost=0.0001)
    tiled_sides = tiling.assign(probes, "left", keys), tiling.assign(
        targets, "right", AXES
    )
    schema = StructType([*probes.drop(*AXES).schema, targets.schema["target"]])
    candidates = tiling.apply(
        *tiled_sides, partial(_find_nearest_candidates, block, reach_m), schema
    )

    distances_df = candidates.withColumn(
        "distance_m", distance_m(F.col("point"), F.col("target.point"))
    )
    is_in_range = F.coalesce(F.col("distance_m") <= reach_m, F.lit(False))
    nearest_df = first_per_key(
        distances_df,
        keys,
        [~is_in_range, F.rint(F.col("distance_m") * 1000), F.col("target")[order_by]],
    )
    target_cols = {name: F.when(is_in_range, F.col("target")[name]) for name in carry}
    return nearest_df.withColumns(
        {**target_cols, "distance_m": F.when(is_in_range, F.col("distance_m"))}
    ).drop("target")


def _is_within_chord(chord_m: float, *axes: np.ndarray) -> np.ndarray:
    return (
        sum(
            (left_coord - right_coord) ** 2
            for left_coord, right_coord in zip(axes[:3], axes[3:])
        )
        <= chord_m**2
    )


def _find_nearest_candidates(
    block: Sequence[str], reach_m: float, left: pa.Table, right: pa.Table
) -> Iterator[list]:
    """Yield each probe in a bucket with its nearest-neighbour candidates, or with null if it has none.

    Targets are sorted by ``z`` (south to north). Each probe's search window expands until both
    ends are further away along ``z`` than the shortest distance found so far.
    """
    left_block, right_block = assign_group_ids([left, right], block)
    probe_xyz, target_xyz = (
        np.stack([side[axis].to_numpy() for axis in AXES]) for side in (left, right)
    )
    sort_idx = np.lexsort((target_xyz[2], right_block))
    target_xyz, right_block = target_xyz[:, sort_idx], right_block[sort_idx]
    block_start, block_end = (
        np.searchsorted(right_block, left_block, side) for side in ("left", "right")
    )
    insert_idx = np.searchsorted(
        right_block * 4 * EARTH_RADIUS_M + target_xyz[2],
        left_block * 4 * EARTH_RADIUS_M + probe_xyz[2],
    )

    left_output = left.drop_columns([TILE_COLUMN, *AXES])
    pending = block_start < block_end
    unmatched = np.ones(left.num_rows, bool)
    window_size = 16
    while pending.any():
        for batch in batch_by_size(
            np.flatnonzero(pending), window_size, _MAX_DISTANCES_PER_BATCH
        ):
            start = np.maximum(
                np.minimum(
                    insert_idx[batch] - window_size // 2, block_end[batch] - window_size
                ),
                block_start[batch],
            )
            window = start[:, None] + np.arange(window_size)
            deltas = (
                target_xyz.take(window, axis=1, mode="clip") - probe_xyz[:, batch, None]
            )
            distances = np.where(
                window < block_end[batch, None],
                np.sqrt(np.einsum("aij,aij->ij", deltas, deltas)),
                np.inf,
            )
            max_distance = np.minimum(distances.min(axis=1), reach_m) + _TIE_MARGIN_M
            south_done = (start == block_start[batch]) | (
                -deltas[2, :, 0] > max_distance
            )
            done = south_done & (
                (start + window_size >= block_end[batch])
                | (deltas[2, :, -1] > max_distance)
            )
            row_idx, window_idx = np.nonzero(
                done[:, None] & (distances <= max_distance[:, None])
            )
            pending[batch[done]] = unmatched[batch[row_idx]] = False
            if len(row_idx):
                yield left_output.take(batch[row_idx]).columns + [
                    right["target"].take(sort_idx[window[row_idx, window_idx]])
                ]
        window_size = min(4 * window_size, right.num_rows)
    yield left_output.filter(unmatched).columns + [pa.nulls(int(unmatched.sum()))]
