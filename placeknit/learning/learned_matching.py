"""Record linkage with a trained model instead of fixed thresholds, and active learning to select pairs for review."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeknit.functions.text import null_if_empty
from placeknit.learning.pair_model import PairModel, with_features
from placeknit.learning.rules import is_held_out
from placeknit.operators.cascade import BEST_MATCH_COLUMNS
from placeknit.operators.cleaning import GEO_CELL_COLUMNS
from placeknit.operators.evaluation import PAIR_KEY
from placeknit.operators.lineage import scratch_table
from placeknit.operators.ranking import first_per_key, with_row_number
from placeknit.operators.similarity_join import Tier, find_best_matches_per_tier
from placeknit.operators.spatial import match_within_radius

# Low-threshold tiers that each contribute their best match as a candidate. Tiers in the same list share a shuffle.
_CANDIDATE_TIERS = (
    [
        Tier("name in cell", "sorted_name", 50, GEO_CELL_COLUMNS),
        Tier("key in zip", "match_key", 72, ("zip",)),
        Tier("name in zip", "sorted_name", 75, ("zip",)),
        Tier("address in zip", "standard_address", 85, ("zip",)),
        Tier("name at house", "sorted_name", 50, ("zip", "house_number")),
    ],
    [Tier("address under name", "standard_address", 80, ("sorted_name",))],
)


def score_candidate_pairs(
    incoming: DataFrame, candidates: DataFrame, model: PairModel
) -> DataFrame:
    """Return candidate pairs with their ``features``, ``probability`` and ``customer_id``.

    Both tables must come from :func:`with_comparison_fields`. A pair is a candidate if it is the incoming row's
    best match on any single criterion, whether or not the ZIPs match.
    """
    nullified_cols = {
        field: null_if_empty(F.col(field))
        for field in ("sorted_name", "standard_address")
    }
    probes = incoming.withColumns(nullified_cols)
    targets = candidates.withColumns(nullified_cols)
    match_dfs = [match_within_radius(incoming, candidates, threshold=70)]
    for tiers in _CANDIDATE_TIERS:
        columns = {name: None for tier in tiers for name in tier.left_columns}
        match_dfs.append(
            find_best_matches_per_tier(
                probes.select("row_id", *columns),
                targets,
                tiers,
                ["row_id"],
                BEST_MATCH_COLUMNS,
            )
        )
    pairs = reduce(
        DataFrame.union, (df.select("row_id", *BEST_MATCH_COLUMNS) for df in match_dfs)
    ).distinct()
    # Materialize the pairs: joining their rows reads them twice, which would rerun every candidate search.
    return with_features(scratch_table(pairs), incoming, candidates).withColumn(
        "probability", model.probability()
    )


def link_by_model(
    incoming: DataFrame, candidates: DataFrame, model: PairModel
) -> DataFrame:
    """Return every incoming row with its most probable candidate, or with nulls if no probability reaches 0.5."""
    scored = score_candidate_pairs(incoming, candidates, model).select(
        "row_id", *BEST_MATCH_COLUMNS, "probability"
    )
    best_matches = first_per_key(
        scored, ["row_id"], [-F.col("probability"), "master_row"]
    )
    return incoming.select("row_id").join(
        best_matches.filter(F.col("probability") >= 0.5), "row_id", "left"
    )


def select_pairs_for_review(
    scored: DataFrame, reviews: DataFrame, budget: int = 500
) -> DataFrame:
    """Select up to ``budget`` unreviewed candidate pairs by uncertainty sampling, most informative first.

    Pairs with nearly equal features are redundant, so each feature bucket contributes only its most uncertain
    pair, and each incoming row at most one pair. A bucket's ``priority`` is the total uncertainty of its
    ``similar_pairs``. Held-out rows are excluded because the model is never trained on them.
    """
    unreviewed = scored.filter(~is_held_out()).join(
        reviews, list(PAIR_KEY), "left_anti"
    )
    uncertainty = 1 - F.abs(2 * F.col("probability") - 1)
    feature_bucket = F.transform(
        F.array("features.*"), lambda value: F.rint(value * 4).cast("int")
    )
    pairs = unreviewed.select(
        "row_id",
        *BEST_MATCH_COLUMNS,
        "probability",
        uncertainty.alias("uncertainty"),
        feature_bucket.alias("lesson")
    )
    # Decimal sums are order-independent, which keeps the selection deterministic.
    priority = (
        F.sum(F.col("uncertainty").cast("decimal(10, 9)"))
        .cast("double")
        .alias("priority")
    )
    by_uncertainty = [-F.col("uncertainty"), *PAIR_KEY]
    representatives = first_per_key(
        pairs, ["lesson"], by_uncertainty, F.count("*").alias("similar_pairs"), priority
    )
    by_priority = [-F.col("priority"), *PAIR_KEY]
    selected = (
        first_per_key(representatives.drop("lesson"), ["row_id"], by_priority)
        .orderBy(*by_priority)
        .limit(budget)
    )
    ranked = with_row_number(selected, by_priority, "review_rank")
    return ranked.select(F.col("review_rank").cast("int"), *selected.columns)
