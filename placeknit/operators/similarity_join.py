"""Exact text similarity joins: no pair that meets a threshold is missed.

Spark shuffles both sides once, into the tiles of :mod:`placeknit.operators.tiling`. Each task
prefilters and scores its tiles and emits only matching pairs, so rejected pairs never become rows.

Every join returns the left columns, then ``match_type`` (the tier's label), ``best_match`` (the
right-side text), ``match_score`` and the right-side columns named in ``carry``.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from placeknit.functions.arrays import expand_ranges, batch_by_size, find_run_starts
from placeknit.functions.screening import SELECTIVE_THRESHOLD, SimilarityFilter
from placeknit.functions.similarity import TextBatch
from placeknit.operators.lineage import checkpoint
from placeknit.operators.ranking import first_per_key, top_per_key
from placeknit.operators.tiling import TILE_COLUMN, Tiling, assign_group_ids, plan_tiles

MATCH_SCHEMA = (
    StructField("match_type", StringType()),
    StructField("best_match", StringType()),
    StructField("match_score", DoubleType()),
)

# Measured costs per pair, relative to the cost of shuffling one row.
_BULK_COST = 0.00003
_SCREENING_COST = 0.0002
_SCORING_COST = 0.01
# Tile size multiplier for bulk searches. It reduces row replication by the same factor.
BULK_TILE_SCALE = 4
_MAX_ROWS_PER_BATCH = 100_000

ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class PairCondition:
    """An additional join predicate. ``holds`` receives one array per left column, then one per right column."""

    left: tuple[str, ...]
    right: tuple[str, ...]
    holds: Callable[..., np.ndarray]


@dataclass(frozen=True)
class Tier:
    """A match rule: rows must share the blocking key ``block`` and score at least ``threshold`` on ``text``.

    Both sides use the same names for these columns. Nulls never match and are not scored.
    ``in_bulk`` does not affect results: it plans larger tiles, for blocks with high text cardinality on both sides.
    """

    label: str
    text: str
    threshold: float
    block: tuple[str, ...] = ()
    condition: PairCondition | None = None
    in_bulk: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.threshold <= 100:
            raise ValueError(f"a threshold must be from 0 to 100, not {self.threshold}")

    @property
    def left_columns(self) -> tuple[str, ...]:
        return (
            *self.block,
            self.text,
            *(self.condition.left if self.condition else ()),
        )

    @property
    def right_columns(self) -> tuple[str, ...]:
        return (
            *self.block,
            self.text,
            *(self.condition.right if self.condition else ()),
        )


def tier_number(tiers: Sequence[Tier]) -> Column:
    """Return the 1-based position of ``match_type`` in ``tiers``. Unmatched rows sort last."""
    labels = F.lit([tier.label for tier in tiers])
    return F.coalesce(
        F.array_position(labels, F.col("match_type")), F.lit(len(tiers) + 1)
    )


def similar_pairs(
    left: DataFrame, right: DataFrame, tiers: Sequence[Tier], carry: Sequence[str] = ()
) -> DataFrame:
    """Return one row per matching pair and tier. Duplicates multiply pairs, so deduplicate inputs where possible."""
    right = _prepare_right_side(right, tiers, carry)
    return _run_tiled_join(
        _plan_tiling(left, right, tiers),
        left,
        left.columns,
        right,
        carry,
        partial(_match_each_tier, tiers, carry, None),
    )


def find_best_matches(
    left: DataFrame,
    right: DataFrame,
    tiers: Sequence[Tier],
    keys: Sequence[str],
    carry: Sequence[str],
) -> DataFrame:
    """Return each left row once, with its best match or nulls. ``keys`` uniquely identify a left row.

    The first tier with a match is used, and later tiers skip the row. Within a tier, matches are
    ranked by highest score, then by the lowest value of the first column in ``carry``.
    """
    return find_best_matches_with_plan(
        left, *plan_best_matches(left, right, tiers, carry), tiers, keys, carry
    )


def find_best_matches_with_plan(
    left: DataFrame,
    right: DataFrame,
    tiling: Tiling,
    tiers: Sequence[Tier],
    keys: Sequence[str],
    carry: Sequence[str],
) -> DataFrame:
    """Like :func:`find_best_matches`, using the right side and tiling returned by :func:`plan_best_matches`."""
    best_matches = _run_tiled_join(
        tiling, left, keys, right, carry, partial(_match_cascade, tiers, carry)
    )
    return (
        _merge_best_matches(best_matches, tiers, keys, carry)
        if tiling.splits_right
        else best_matches
    )


def find_best_matches_per_tier(
    left: DataFrame,
    right: DataFrame,
    tiers: Sequence[Tier],
    keys: Sequence[str],
    carry: Sequence[str],
) -> DataFrame:
    """Like :func:`find_best_matches`, but evaluate every tier and return one result per left row and matching tier."""
    right, tiling = plan_best_matches(left, right, tiers, carry)
    best_matches = _run_tiled_join(
        tiling, left, keys, right, carry, partial(_match_each_tier, tiers, carry, 1)
    )
    return (
        _merge_best_matches(best_matches, tiers, [*keys, "match_type"], carry)
        if tiling.splits_right
        else best_matches
    )


def find_top_matches(
    left: DataFrame,
    right: DataFrame,
    tier: Tier,
    keys: Sequence[str],
    order_by: str,
    entity_col: str,
    count: int,
) -> DataFrame:
    """Return the top ``count`` entities per left row, each with its best-matching right row and its ``rank``.

    Ties are broken by the lowest ``order_by``. Unmatched left rows are dropped.
    """
    carry = (order_by, entity_col)
    deduplicated = first_per_key(
        _prepare_right_side(right, [tier], carry),
        [*tier.right_columns, entity_col],
        [order_by],
    )
    # Among entities with identical text, only the first ``count`` can reach the result through that text.
    right = checkpoint(
        top_per_key(deduplicated, tier.right_columns, [order_by], count).drop("rank")
    )
    tile_matches = _run_tiled_join(
        _plan_tiling(left, right, [tier]),
        left,
        keys,
        right,
        carry,
        partial(_match_top_entities, tier, carry, count),
    )
    by_score = [-F.col("match_score"), order_by]
    best_per_entity = top_per_key(
        tile_matches.repartition(*keys), [*keys, entity_col], by_score, 1
    ).drop("rank")
    return top_per_key(best_per_entity, keys, by_score, count)


def find_earliest_matches(
    left: DataFrame, right: DataFrame, tier: Tier, carry: Sequence[str], count: int
) -> DataFrame:
    """Return, per left row and tile, the best match for each of the ``count`` lowest matched values of ``carry[0]``.

    Ties are broken by the lowest value of ``carry[1]``.
    """
    right = _prepare_right_side(right, [tier], carry)
    return _run_tiled_join(
        _plan_tiling(left, right, [tier]),
        left,
        left.columns,
        right,
        carry,
        partial(_match_earliest, tier, carry, count),
    )


def common_block_columns(tiers: Sequence[Tier]) -> list[str]:
    return [
        name for name in tiers[0].block if all(name in tier.block for tier in tiers)
    ]


def _compared_columns(tiers: Sequence[Tier]) -> list[str]:
    return list(dict.fromkeys(name for tier in tiers for name in tier.right_columns))


def _prepare_right_side(
    right: DataFrame, tiers: Sequence[Tier], carry: Sequence[str]
) -> DataFrame:
    right = right.select(*dict.fromkeys([*_compared_columns(tiers), *carry]))
    for name in common_block_columns(tiers):
        right = right.filter(F.col(name).isNotNull())
    return right


def _plan_tiling(left: DataFrame, right: DataFrame, tiers: Sequence[Tier]) -> Tiling:
    if all(tier.in_bulk for tier in tiers):
        return plan_tiles(
            left, right, common_block_columns(tiers), _BULK_COST, BULK_TILE_SCALE
        )
    is_selective = min(tier.threshold for tier in tiers) >= SELECTIVE_THRESHOLD
    return plan_tiles(
        left,
        right,
        common_block_columns(tiers),
        _SCREENING_COST if is_selective else _SCORING_COST,
    )


def plan_best_matches(
    left: DataFrame, right: DataFrame, tiers: Sequence[Tier], carry: Sequence[str]
) -> tuple[DataFrame, Tiling]:
    """Prepare the right side and plan the tiling for a best-match join.

    Each extra right tile replicates its block's left rows, so the right side is deduplicated if it would be split.
    """
    right = _prepare_right_side(right, tiers, carry)
    tiling = _plan_tiling(left, right, tiers)
    if tiling.splits_right:
        right = checkpoint(first_per_key(right, _compared_columns(tiers), carry[:1]))
        tiling = _plan_tiling(left, right, tiers)
    return right, tiling


def _merge_best_matches(
    tile_matches: DataFrame,
    tiers: Sequence[Tier],
    keys: Sequence[str],
    carry: Sequence[str],
) -> DataFrame:
    order_by = [tier_number(tiers), -F.col("match_score"), carry[0]]
    return first_per_key(tile_matches, keys, order_by).select(*tile_matches.columns)


def _run_tiled_join(
    tiling: Tiling,
    left: DataFrame,
    salt_cols: Sequence[str],
    right: DataFrame,
    carry: Sequence[str],
    match_fn: partial,
) -> DataFrame:
    schema = StructType(
        [*left.schema, *MATCH_SCHEMA, *(right.schema[name] for name in carry)]
    )
    tiled_sides = tiling.assign(left, "left", salt_cols), tiling.assign(
        right, "right", right.columns
    )
    return tiling.apply(*tiled_sides, match_fn, schema)


def _match_each_tier(
    tiers: Sequence[Tier],
    carry: Sequence[str],
    count: int | None,
    left: pa.Table,
    right: pa.Table,
) -> Iterator[list]:
    right = right.sort_by(carry[0]) if count else right
    for tier in tiers:
        for pairs in _score_bucket_pairs(left, right, tier, count):
            yield _build_output_columns(left, right, tier, carry, pairs)


def _match_cascade(
    tiers: Sequence[Tier], carry: Sequence[str], left: pa.Table, right: pa.Table
) -> Iterator[list]:
    right = right.sort_by(carry[0])
    for tier in tiers:
        unmatched = np.ones(left.num_rows, bool)
        for pairs in _score_bucket_pairs(left, right, tier, 1):
            unmatched[pairs[0]] = False
            yield _build_output_columns(left, right, tier, carry, pairs)
        left = left.filter(unmatched)
    yield left.drop_columns(TILE_COLUMN).columns + [pa.nulls(left.num_rows)] * (
        len(MATCH_SCHEMA) + len(carry)
    )


def _match_top_entities(
    tier: Tier, carry: Sequence[str], count: int, left: pa.Table, right: pa.Table
) -> Iterator[list]:
    right = right.sort_by(carry[0])
    (entity_ids,) = assign_group_ids([right], carry[1:])
    for pairs in _score_bucket_pairs(left, right, tier, count, entity_ids):
        yield _build_output_columns(left, right, tier, carry, pairs)


def _match_earliest(
    tier: Tier, carry: Sequence[str], count: int, left: pa.Table, right: pa.Table
) -> Iterator[list]:
    right = right.sort_by(carry[1])
    dense_ranks = np.unique(right[carry[0]].to_numpy(), return_inverse=True)[1]
    for i, j, scores in _score_bucket_pairs(left, right, tier, None):
        sort_idx = np.lexsort((j, -scores, dense_ranks[j], i))
        best_idx = sort_idx[
            find_run_starts((i * len(dense_ranks) + dense_ranks[j])[sort_idx])
        ]
        earliest_idx = best_idx[
            np.arange(len(best_idx)) - np.searchsorted(i[best_idx], i[best_idx]) < count
        ]
        yield _build_output_columns(
            left,
            right,
            tier,
            carry,
            (i[earliest_idx], j[earliest_idx], scores[earliest_idx]),
        )


def _build_output_columns(
    left: pa.Table,
    right: pa.Table,
    tier: Tier,
    carry: Sequence[str],
    pairs: ScoredPairs,
) -> list:
    i, j, scores = pairs
    match_cols = [
        pa.repeat(tier.label, len(i)),
        right[tier.text].take(j),
        pa.array(scores),
    ]
    return (
        left.drop_columns(TILE_COLUMN).take(i).columns
        + match_cols
        + [right[name].take(j) for name in carry]
    )


def _score_bucket_pairs(
    left: pa.Table,
    right: pa.Table,
    tier: Tier,
    count: int | None,
    entity_ids: np.ndarray | None = None,
) -> Iterator[ScoredPairs]:
    """Yield row indices and scores of a bucket's matching pairs, limited to the top ``count`` per left row if set."""
    left_block, right_block = assign_group_ids([left, right], tier.block)
    (left_group,), (right_group,) = assign_group_ids(
        [left], tier.left_columns
    ), assign_group_ids([right], tier.right_columns)
    left_idx = np.flatnonzero(
        (left_group >= 0) & np.isin(left_block, right_block[right_group >= 0])
    )
    target_idx = np.flatnonzero(
        (right_group >= 0) & np.isin(right_block, left_block[left_idx])
    )
    if not len(left_idx):
        return

    # Score duplicate rows once. Among duplicate right rows, only the first can be the single best match.
    _, first_idx, inverse_idx = np.unique(
        left_group[left_idx], return_index=True, return_inverse=True
    )
    probe_idx = left_idx[first_idx]
    left_idx = left_idx[np.argsort(inverse_idx)]
    offsets = np.concatenate([[0], np.cumsum(np.bincount(inverse_idx))])
    if count == 1:
        target_idx = target_idx[
            np.unique(right_group[target_idx], return_index=True)[1]
        ]

    texts = pa.concat_arrays(
        left[tier.text].take(probe_idx).chunks
        + right[tier.text].take(target_idx).chunks
    )
    encoded = texts.dictionary_encode()
    probe_text_ids, target_text_ids = np.split(
        encoded.indices.to_numpy().astype(np.int64), [len(probe_idx)]
    )
    similarity_filter = SimilarityFilter(
        TextBatch(encoded.dictionary),
        tier.threshold,
        best=None if tier.condition else count,
    )
    target_entity_ids = None if entity_ids is None else entity_ids[target_idx]
    for i, j, scores in similarity_filter.accepted(
        probe_text_ids,
        left_block[probe_idx],
        target_text_ids,
        right_block[target_idx],
        target_entity_ids,
    ):
        j = target_idx[j]
        if tier.condition:
            left_values = (
                left[name].to_numpy()[probe_idx[i]] for name in tier.condition.left
            )
            mask = tier.condition.holds(
                *left_values,
                *(right[name].to_numpy()[j] for name in tier.condition.right),
            )
            i, j, scores = i[mask], j[mask], scores[mask]
        if count and len(i):
            mask = _top_k_mask(
                i, j, scores, j if entity_ids is None else entity_ids[j], count
            )
            i, j, scores = i[mask], j[mask], scores[mask]
        for batch in batch_by_size(
            np.arange(len(i)), offsets[i + 1] - offsets[i], _MAX_ROWS_PER_BATCH
        ):
            pair_idx, left_positions = expand_ranges(
                offsets[i[batch]], offsets[i[batch] + 1]
            )
            yield left_idx[left_positions], j[batch[pair_idx]], scores[batch[pair_idx]]


def _top_k_mask(
    i: np.ndarray, j: np.ndarray, scores: np.ndarray, entity_ids: np.ndarray, count: int
) -> np.ndarray:
    """Return a mask selecting the best pair for each of the top ``count`` entities in each run of equal ``i``.

    Ties are broken by the lowest ``j``.
    """
    run_starts = find_run_starts(i)
    run_ids = np.repeat(np.arange(len(run_starts)), np.diff(run_starts, append=len(i)))
    mask = np.zeros(len(i), bool)
    for _ in range(count):
        has_max_score = scores == np.maximum.reduceat(scores, run_starts)[run_ids]
        is_best = (
            j
            == np.minimum.reduceat(np.where(has_max_score, j, j.max()), run_starts)[
                run_ids
            ]
        )
        mask |= is_best & (scores >= 0)
        scores = np.where(entity_ids == entity_ids[is_best][run_ids], -1.0, scores)
    return mask
