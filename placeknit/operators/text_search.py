"""Similarity search for cases where blocking by ZIP or geo cell is not enough: across ZIPs, or within a very large one.

The search is rewritten as an equi-join. Right texts are indexed by their segments, and each left text probes for the
segments that a match must contain, so there are no false negatives. When the threshold is too low for segments to be
selective, texts are joined on length bands instead. MinHash bands are far more selective, but miss a few matches.

Below ``CLOSE_SCORE`` a text needs up to a hundred segment keys and is replicated for each, so large left inputs use a
bulk search instead: they join on bands only, in large tiles, where positional filtering is cheap. This is also exact.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeknit.functions.grams import minhash_bands
from placeknit.functions.screening import POSITION_THRESHOLD
from placeknit.functions.segments import probe_keys, segment_keys
from placeknit.operators.joins import LookupTable, look_up
from placeknit.operators.lineage import checkpoint, scratch_table
from placeknit.operators.ranking import first_per_key
from placeknit.operators.similarity_join import (
    BULK_TILE_SCALE,
    Tier,
    find_best_matches,
    find_best_matches_per_tier,
    common_block_columns,
    plan_best_matches,
    find_best_matches_with_plan,
    similar_pairs,
)
from placeknit.operators.tiling import DEFAULT_TILE_ROWS, get_tile_rows

# A block with more right rows than this is searched as if it were a separate table.
LARGE_BLOCK_ROWS = DEFAULT_TILE_ROWS
# Matches at or above CLOSE_SCORE need very few keys. Below _LEAST_INDEXED, segments are too short to be selective.
CLOSE_SCORE, _LEAST_INDEXED = 95.0, 85.0
_MAX_BANDS = 64
# Left inputs with more rows than this use the bulk search.
MAX_SEGMENTED_ROWS = 16_384

# Texts that barely score 85 share about 55% of their trigrams (40% if short). These settings give 99% (88%) recall.
BANDS, BAND_SIZE = 32, 3

Search = tuple[DataFrame, DataFrame, Tier]


def search_best(
    left: DataFrame,
    right: DataFrame,
    tier: Tier,
    key: Sequence[str],
    carry: Sequence[str],
) -> DataFrame:
    """Return the exact result of :func:`find_best_matches` for a tier with large blocks or no blocking key.

    When the right texts exceed one tile, each distinct left text is resolved by the cheapest pass that guarantees its
    best match: an exact match first, then a close match. A lower-scoring hit from those passes raises that text's
    threshold for the full search, which then needs fewer keys or length bands.
    """
    right = _deduplicate_by_text(right, tier, carry)
    match_cols = list(tier.left_columns)
    text = F.col(tier.text)
    if tier.condition or _max_tiles_per_block(right, tier) <= 1:
        return find_best_matches(left, right, [tier], key, carry)
    probes = scratch_table(left.select(*match_cols).dropna().distinct())
    score = F.col("match_score")
    exact_cols = {
        "match_type": F.lit(tier.label),
        "best_match": text,
        "match_score": F.lit(100.0),
    }
    exact_matches = (
        probes.join(right, match_cols)
        .withColumns(exact_cols)
        .select(*match_cols, *exact_cols, *carry)
    )
    probes = scratch_table(probes.join(right, match_cols, "left_anti"))
    if _should_use_bulk_search(probes, tier):
        fuzzy_matches = _select_best_matches(
            _build_bulk_search(
                probes, right, tier, *_length_and_bounds(tier, F.lit(tier.threshold))
            ),
            match_cols,
            carry,
        )
        return look_up(
            left, exact_matches.unionByName(fuzzy_matches), match_cols, "left"
        )

    close_score = max(tier.threshold, CLOSE_SCORE)
    join_keys = probe_keys(text, close_score, F.lit(close_score)), segment_keys(
        text, close_score
    )
    hits = scratch_table(
        _select_best_matches(
            _build_keyed_search(probes, right, tier, *join_keys), match_cols, carry
        )
    )
    results = [exact_matches, hits.filter(score >= close_score)]
    if tier.threshold < close_score:
        min_scores = probes.join(hits, match_cols, "left").select(
            *match_cols, F.coalesce(score, F.lit(tier.threshold))
        )
        unresolved = min_scores.toDF(*match_cols, "_floor").filter(
            F.col("_floor") < close_score
        )
        results.append(
            _select_best_matches(
                _build_text_search(unresolved, right, tier, F.col("_floor")),
                match_cols,
                carry,
            ).drop("_floor")
        )
    return look_up(left, reduce(DataFrame.unionByName, results), match_cols, "left")


def search_blocks(
    left: DataFrame,
    right: DataFrame,
    tiers: Sequence[Tier],
    key: Sequence[str],
    carry: Sequence[str],
) -> DataFrame:
    """Return the result of :func:`find_best_matches`, routing very large blocks through :func:`search_best`."""
    right, tiling = plan_best_matches(left, right, tiers, carry)
    if not (
        tiling.splits_right
        and (large_blocks := _find_large_blocks(right, common_block_columns(tiers)))
    ):
        return find_best_matches_with_plan(left, right, tiling, tiers, key, carry)
    (regular_left, unmatched), (regular_right, large_right) = _split_by_block_size(
        left, large_blocks
    ), _split_by_block_size(right, large_blocks)
    results = [find_best_matches(regular_left, regular_right, tiers, key, carry)]
    is_matched = F.col("match_type").isNotNull()
    for tier in tiers:
        tier_result = scratch_table(
            search_best(unmatched.select(*left.columns), large_right, tier, key, carry)
        )
        results.append(tier_result.filter(is_matched))
        unmatched = tier_result.filter(~is_matched)
    return reduce(DataFrame.unionByName, [*results, unmatched])


def search_pairs(
    left: DataFrame, right: DataFrame, tier: Tier, carry: Sequence[str] = ()
) -> DataFrame:
    """Run :func:`similar_pairs` on materialized, deduplicated tables, adding join keys within very large blocks."""
    if not (large_blocks := _find_large_blocks(right, tier.block)):
        return similar_pairs(left, right, [tier], carry)
    regular_sides, large_sides = zip(
        _split_by_block_size(left, large_blocks),
        _split_by_block_size(right, large_blocks),
    )
    *keyed_sides, keyed_tier = _build_text_search(
        *large_sides, tier, F.lit(tier.threshold)
    )
    keyed_pairs = (
        similar_pairs(*keyed_sides, [keyed_tier], carry).drop("_key").distinct()
    )
    return similar_pairs(*regular_sides, [tier], carry).unionByName(keyed_pairs)


def search_approximately(
    left: DataFrame,
    right: DataFrame,
    tier: Tier,
    carry: Sequence[str],
    bands: int = BANDS,
    band_size: int = BAND_SIZE,
) -> DataFrame:
    """Approximate :func:`search_best` with MinHash LSH, which is far cheaper but misses a few borderline pairs.

    There are no false positives. Whether two texts become a candidate pair depends only on those texts, ``bands`` and
    ``band_size``, never on other rows. Each additional hash per band makes random collisions about ten times rarer,
    and requires 1.8 times as many bands for the same recall.
    """
    match_cols = list(tier.left_columns)
    band_keys = minhash_bands(
        F.col(tier.text), width=3, padding=1, bands=bands, band_size=band_size
    )
    probes = left.select(*match_cols).dropna().distinct()
    right = _deduplicate_by_text(right, tier, carry)
    # Each text is shuffled once per band, so sort for compression and drop columns that can be joined back later.
    # The band keys are several times larger than the text, and cheaper to recompute than to materialize.
    targets = right.select(*dict.fromkeys([*tier.right_columns, carry[0]]))
    sides = (
        scratch_table(_repartition_sorted_texts(df, tier)).withColumn(
            "_key", F.explode(band_keys)
        )
        for df in (probes, targets)
    )
    best_matches = scratch_table(
        _select_best_matches(
            (*sides, replace(tier, block=(*tier.block, "_key"))), match_cols, carry[:1]
        )
    )
    carry_lookup = right.select(
        *tier.block, F.col(tier.text).alias("best_match"), *carry
    )
    enriched = look_up(
        best_matches, carry_lookup, [*tier.block, "best_match", carry[0]]
    )
    return look_up(
        left, enriched.select(*best_matches.columns, *carry[1:]), match_cols, "left"
    )


def add_search_keys(
    left: DataFrame,
    right: DataFrame,
    tier: Tier,
    measure: Column,
    bounds: tuple[Column, Column],
    min_score: Column | None = None,
) -> Search:
    """Explode both sides to one row per ``_key`` and add it to the blocking key, if the right side exceeds one tile.

    A left row is paired with every right row whose ``measure`` is within its ``bounds`` and that scores at least its
    ``min_score`` (default: the tier threshold). A null bound means unbounded. Its keys are segments or, if
    ``min_score`` is too low for segments, the bands of ``measure`` that overlap its bounds. A bulk search uses band
    keys for all left rows.
    """
    if (num_tiles := _max_tiles_per_block(right, tier)) <= 1:
        return left, right, tier
    if _should_use_bulk_search(left, tier):
        return _build_bulk_search(left, right, tier, measure, bounds)
    left_bands, right_band = _band_keys(right, num_tiles, measure, bounds)
    text = F.col(tier.text)
    index_threshold = max(tier.threshold, _LEAST_INDEXED)
    min_score = F.lit(tier.threshold) if min_score is None else min_score
    left_keys = F.when(
        min_score >= index_threshold, probe_keys(text, index_threshold, min_score)
    ).otherwise(left_bands)
    return _build_keyed_search(
        left,
        right,
        tier,
        left_keys,
        F.array_append(segment_keys(text, index_threshold), right_band.cast("long")),
    )


def _should_use_bulk_search(left: DataFrame, tier: Tier) -> bool:
    return (
        POSITION_THRESHOLD <= tier.threshold < CLOSE_SCORE
        and left.count() > MAX_SEGMENTED_ROWS
    )


def _build_bulk_search(
    left: DataFrame,
    right: DataFrame,
    tier: Tier,
    measure: Column,
    bounds: tuple[Column, Column],
) -> Search:
    """Build a search keyed only on bands of ``measure``, each sized to fill about one large tile."""
    left_bands, right_band = _band_keys(
        right, _max_tiles_per_block(right, tier) / BULK_TILE_SCALE, measure, bounds
    )
    return _build_keyed_search(
        left, right, replace(tier, in_bulk=True), left_bands, F.array(right_band)
    )


def _band_keys(
    right: DataFrame, num_tiles: float, measure: Column, bounds: tuple[Column, Column]
) -> tuple[Column, Column]:
    """Return the quantile bands overlapping a left row's ``bounds``, and the band of a right row's ``measure``."""
    num_bands = min(max(math.ceil(num_tiles / 0.8), 2), _MAX_BANDS)
    quantiles = F.percentile_approx(
        measure, [i / num_bands for i in range(1, num_bands)]
    )
    edges = F.lit(sorted(set(right.agg(quantiles).first()[0])))

    def get_band(value: Column) -> Column:
        return F.size(F.filter(edges, lambda edge: edge < value)) + 1

    last_band = F.when(bounds[1].isNull(), F.size(edges) + 1).otherwise(
        get_band(bounds[1])
    )
    return F.sequence(get_band(bounds[0]), last_band), get_band(measure)


def _build_text_search(
    left: DataFrame, right: DataFrame, tier: Tier, min_score: Column
) -> Search:
    return add_search_keys(
        left, right, tier, *_length_and_bounds(tier, min_score), min_score
    )


def _length_and_bounds(
    tier: Tier, min_score: Column
) -> tuple[Column, tuple[Column, Column]]:
    """Return the text length and the bounds on candidate lengths that can reach ``min_score``."""
    length = F.length(tier.text)
    ratio = F.greatest(min_score / (200 - min_score) - 1e-9, F.lit(1e-12))
    return length, (length * ratio, (length + 1e-3) / ratio)


def _build_keyed_search(
    left: DataFrame, right: DataFrame, tier: Tier, left_keys: Column, right_keys: Column
) -> Search:
    """Build a search on the given keys, materialized because both block sizing and the join read them."""
    sides = (
        scratch_table(df.withColumn("_key", F.array_distinct(keys))).withColumn(
            "_key", F.explode("_key")
        )
        for df, keys in (
            (_repartition_texts(left, tier), left_keys),
            (_repartition_texts(right, tier), right_keys),
        )
    )
    return *sides, replace(tier, block=(*tier.block, "_key"))


def _repartition_texts(df: DataFrame, tier: Tier) -> DataFrame:
    """Repartition by text. Key generation is expensive for the input size, so Spark would use too few tasks."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), tier.text
    )


def _repartition_sorted_texts(df: DataFrame, tier: Tier) -> DataFrame:
    """Like :func:`_repartition_texts`, but range-partition and sort so that shared prefixes compress well."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(num_partitions, tier.text).sortWithinPartitions(
        tier.text
    )


def _select_best_matches(
    search: Search, match_cols: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    probes, targets, tier = search
    best_per_key = find_best_matches_per_tier(
        probes, targets, [tier], match_cols, carry
    ).drop("_key")
    return first_per_key(best_per_key, match_cols, [-F.col("match_score"), carry[0]])


def _deduplicate_by_text(
    right: DataFrame, tier: Tier, carry: Sequence[str]
) -> DataFrame:
    match_cols = list(tier.right_columns)
    return checkpoint(
        first_per_key(
            right.select(*match_cols, *carry).dropna(subset=match_cols),
            match_cols,
            carry[:1],
        )
    )


def _max_tiles_per_block(right: DataFrame, tier: Tier) -> float:
    """Return the size of the largest block, in tiles."""
    max_block_rows = right.groupBy(*tier.block).count().agg(F.max("count")).first()[0]
    return (max_block_rows or 0) / get_tile_rows(right.sparkSession)


def _find_large_blocks(right: DataFrame, block: Sequence[str]) -> LookupTable | None:
    large_blocks = (
        right.groupBy(*block)
        .count()
        .filter(F.col("count") > LARGE_BLOCK_ROWS)
        .select(*block)
    )
    return (
        LookupTable(large_blocks, block)
        if block and not large_blocks.isEmpty()
        else None
    )


def _split_by_block_size(
    df: DataFrame, large_blocks: LookupTable
) -> tuple[DataFrame, ...]:
    """Split ``df`` into the rows in regular blocks and the rows in large blocks."""
    return tuple(
        large_blocks.attach(df, how).select(*df.columns)
        for how in ("left_anti", "left_semi")
    )
