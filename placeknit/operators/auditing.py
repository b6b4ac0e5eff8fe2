"""Audit linkage results and surface matched and unmatched rows for manual review."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeknit.functions.geo import distance_m
from placeknit.functions.text import null_if_empty
from placeknit.operators.cascade import (
    ADDRESS_IN_ZIP,
    GEO_CELL,
    STANDARD_TIERS,
    BEST_MATCH_COLUMNS,
    link,
    is_matched_by,
)
from placeknit.operators.cleaning import MATCH_FIELDS
from placeknit.operators.geocoding import link_with_points
from placeknit.operators.joins import look_up
from placeknit.operators.lineage import checkpoint
from placeknit.operators.ranking import first_per_key, top_per_key
from placeknit.operators.similarity_join import (
    find_best_matches_per_tier,
    tier_number,
    find_top_matches,
)
from placeknit.operators.spellings import (
    get_customer_spellings,
    find_similar_spellings,
    spellings,
)

# Fallback tier that accepts any score. It runs after the address tier, which matches most rows far more cheaply.
_CLOSEST_IN_ZIP = replace(ADDRESS_IN_ZIP, label="closest", threshold=0)


def explain_unmatched_rows(incoming: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return rows unmatched by the standard tiers, with the reason and the most similar candidate in their ZIP."""
    tiers = (*STANDARD_TIERS, _CLOSEST_IN_ZIP)
    linked = link(incoming.select("row_id", *MATCH_FIELDS), candidates, tiers)
    reason = (
        F.when(F.col("zip").isNull(), "no_zip")
        .when(~F.col("is_matched"), "unknown_zip")
        .when(null_if_empty(F.col("name")).isNull(), "no_name")
        .otherwise("low_score")
    )
    return linked.filter(
        ~is_matched_by(GEO_CELL) & ~is_matched_by(ADDRESS_IN_ZIP)
    ).select(
        "row_id",
        reason.alias("reason"),
        F.col("customer_id").alias("closest_customer_id"),
        F.col("match_score").alias("closest_score"),
    )


def find_closest_in_zip(incoming: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return rows whose ZIP has candidates, each with the most similar one by match key, regardless of score."""
    return link(incoming, candidates, (ADDRESS_IN_ZIP, _CLOSEST_IN_ZIP)).filter(
        "is_matched"
    )


def compute_score_quantiles(
    scored: DataFrame, by: str, percentiles: tuple[int, ...] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate percentiles of ``match_score`` per group, with a rank error of at most 0.1%."""
    quantiles = F.percentile_approx(
        "match_score", [percentile / 100 for percentile in percentiles], accuracy=1000
    )
    groups = scored.groupBy(by).agg(
        F.count("*").alias("n_rows"), quantiles.alias("scores")
    )
    exploded = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "scores")).alias(
        "percentile", "score"
    )
    return groups.select(by, "n_rows", exploded).select(
        by, "percentile", "n_rows", "score"
    )


def find_top_candidates(
    incoming: DataFrame, candidates: DataFrame, top_n: int = 3, threshold: float = 60
) -> DataFrame:
    """Return the ``top_n`` most similar customers by match key in each row's ZIP, for manual review."""
    rows = incoming.select("row_id", "zip", "match_key")
    tier = replace(ADDRESS_IN_ZIP, threshold=threshold)
    ranked = find_top_matches(
        rows, candidates, tier, ["row_id"], *BEST_MATCH_COLUMNS, top_n
    )
    return ranked.select(
        "row_id",
        F.col("rank").alias("candidate_rank"),
        *BEST_MATCH_COLUMNS,
        "match_score",
    )


def find_ambiguous_matches(incoming: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return matches whose tier accepts more than one customer, along with the second-best customer."""
    row_spellings = checkpoint(spellings(incoming, "row_id"))
    distinct_spellings = checkpoint(row_spellings.select("spelling").distinct())
    pairs = find_similar_spellings(
        distinct_spellings, checkpoint(get_customer_spellings(candidates))
    )
    score_order = [-F.col("match_score"), "master_row"]
    accepted = checkpoint(
        first_per_key(
            pairs.drop("other_spelling"), ["spelling", "customer_id"], score_order
        )
    )
    alternative_counts = accepted.groupBy("spelling").agg(
        (F.count("*") - 1).alias("n_rivals")
    )

    def value_at_rank(rank: int, col_name: str) -> Column:
        return F.max(F.when(F.col("rank") == rank, F.col(col_name)))

    top_two = top_per_key(accepted, ["spelling"], score_order, 2)
    pivoted = top_two.groupBy("spelling", "match_type").agg(
        value_at_rank(1, "customer_id").alias("customer_id"),
        value_at_rank(1, "match_score").alias("match_score"),
        value_at_rank(2, "customer_id").alias("rival_customer_id"),
        value_at_rank(2, "match_score").alias("rival_score"),
    )
    per_tier = look_up(
        row_spellings, pivoted.join(alternative_counts, "spelling"), ["spelling"]
    ).drop("spelling")
    return first_per_key(per_tier, ["row_id"], [tier_number(STANDARD_TIERS)]).filter(
        F.col("n_rivals") > 0
    )


def compare_tier_matches(
    incoming: DataFrame, candidates: DataFrame, threshold: float | None = None
) -> DataFrame:
    """Run each standard tier independently and pivot its customer and score into columns for each row."""
    tiers = [
        tier if threshold is None else replace(tier, threshold=threshold)
        for tier in STANDARD_TIERS
    ]
    matches = find_best_matches_per_tier(
        incoming.select("row_id", *MATCH_FIELDS),
        candidates,
        tiers,
        ["row_id"],
        BEST_MATCH_COLUMNS,
    )
    return matches.groupBy("row_id").agg(
        *(
            F.max(F.when(is_matched_by(tier), F.col(source_col))).alias(
                f"{prefix}_{suffix}"
            )
            for prefix, tier in (("geo", GEO_CELL), ("address", ADDRESS_IN_ZIP))
            for suffix, source_col in (
                ("customer_id", "customer_id"),
                ("score", "match_score"),
            )
        )
    )


def find_tier_conflicts(incoming: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return rows that the geo and address tiers match to different customers."""
    return compare_tier_matches(incoming, candidates).filter(
        F.col("geo_customer_id") != F.col("address_customer_id")
    )


def find_distant_matches(
    incoming: DataFrame, candidates: DataFrame, threshold_m: float = 1000.0
) -> DataFrame:
    """Return matches more than ``threshold_m`` apart, which suggests a wrong branch or bad coordinates on one side."""
    distance = distance_m(F.col("point"), F.col("master_point")).alias("distance_m")
    matches = link_with_points(incoming, candidates).select(
        "row_id", *BEST_MATCH_COLUMNS, "match_score", distance
    )
    return matches.filter(F.col("distance_m") > threshold_m)


def sample_for_review(
    linked: DataFrame, per_stratum: int = 20, band_width: int = 5
) -> DataFrame:
    """Sample matches deterministically, stratified by tier and score band, taking the lowest ``row_id`` hashes."""
    band = (
        (F.floor(F.col("match_score") / band_width) * band_width)
        .cast("int")
        .alias("score_band")
    )
    matches = checkpoint(
        linked.filter("is_matched").select(
            "row_id", "match_type", band, "customer_id", "match_score"
        )
    )
    stratum_cols = ["match_type", "score_band"]
    sampled = top_per_key(
        matches,
        stratum_cols,
        [F.sha2(F.col("row_id").cast("string"), 256)],
        per_stratum,
    )
    stratum_sizes = matches.groupBy(*stratum_cols).agg(
        F.count("*").alias("stratum_rows")
    )
    return look_up(sampled, stratum_sizes, stratum_cols).select(
        *matches.columns, "stratum_rows"
    )
