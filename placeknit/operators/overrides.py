"""Apply manual review overrides to the cascade's matches to produce the final links."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeknit.operators.cascade import STANDARD_TIERS, BEST_MATCH_COLUMNS, link
from placeknit.operators.cleaning import MATCH_FIELDS
from placeknit.operators.evaluation import get_majority_verdicts
from placeknit.operators.joins import look_up
from placeknit.operators.lineage import scratch_table
from placeknit.operators.ranking import first_per_key
from placeknit.operators.similarity_join import tier_number, find_top_matches

REVIEW_MATCH_TYPE = "review"

# Top-k searches are batched by similar k: rows are bucketed by the next power of this base above their rejection count.
_DEPTH_BASE = 8


def apply_verdicts(
    incoming: DataFrame, candidates: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return each row's ``cascade_customer_id`` with its final ``customer_id`` and ``match_type`` after review.

    A customer is confirmed for a row if any pair's verdict is true, and rejected if all are false. Confirmed customers take
    precedence: the cascade's match if confirmed, otherwise the lowest id. Only rows whose match was rejected are rematched.
    """
    candidates = scratch_table(candidates.select(*BEST_MATCH_COLUMNS, *MATCH_FIELDS))
    pair_verdicts = look_up(
        get_majority_verdicts(reviews).dropna(subset="verdict"),
        candidates.select(*BEST_MATCH_COLUMNS),
        ["master_row"],
    )
    customer_verdicts = scratch_table(
        pair_verdicts.groupBy("row_id", "customer_id").agg(
            F.bool_or("verdict").alias("is_confirmed")
        )
    )
    linked = link(incoming.select("row_id", *MATCH_FIELDS), candidates)
    cascade_customer_id = F.col("customer_id").alias("cascade_customer_id")
    linked = scratch_table(
        linked.select("row_id", *MATCH_FIELDS, cascade_customer_id, "match_type")
    )

    is_cascade_match = F.col("customer_id").eqNullSafe(F.col("cascade_customer_id"))
    is_confirmed = F.col("is_confirmed")
    overrides = (
        customer_verdicts.join(linked, "row_id")
        .groupBy("row_id")
        .agg(
            F.min(F.when(is_confirmed, F.struct(~is_cascade_match, "customer_id")))[
                "customer_id"
            ].alias("confirmed"),
            F.bool_or(is_cascade_match & ~is_confirmed).alias("is_overruled"),
            F.count_if(~is_confirmed).alias("n_rejected"),
        )
    )
    with_overrides = scratch_table(linked.join(overrides, "row_id", "left"))
    has_confirmed = F.col("confirmed").isNotNull()
    is_overruled = F.coalesce("is_overruled", F.lit(False))
    fallback_matches = _find_next_best_matches(
        with_overrides.filter(is_overruled & ~has_confirmed),
        candidates,
        customer_verdicts,
    )
    outcome = (
        F.when(
            has_confirmed,
            F.struct(
                F.col("confirmed").alias("customer_id"),
                F.lit(REVIEW_MATCH_TYPE).alias("match_type"),
            ),
        )
        .when(is_overruled, F.col("second"))
        .otherwise(
            F.struct(F.col("cascade_customer_id").alias("customer_id"), "match_type")
        )
    )
    resolved = with_overrides.join(fallback_matches, "row_id", "left").withColumn(
        "outcome", outcome
    )
    return resolved.select("row_id", "cascade_customer_id", "outcome.*")


def _find_next_best_matches(
    rows: DataFrame, candidates: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Return each row's best non-rejected match as ``second``. Searching the top ``n_rejected + 1`` customers is enough."""
    depth_bucket = F.pow(_DEPTH_BASE, F.length(F.conv("n_rejected", 10, _DEPTH_BASE)))
    k_by_bucket = dict(
        rows.groupBy(depth_bucket).agg(F.max("n_rejected") + 1).collect()
    ) or {0: 1}
    top_matches = (
        find_top_matches(
            rows.filter(depth_bucket == bucket).select("row_id", *MATCH_FIELDS),
            candidates,
            tier,
            ["row_id"],
            *BEST_MATCH_COLUMNS,
            k
        )
        for bucket, k in k_by_bucket.items()
        for tier in STANDARD_TIERS
    )
    eligible = reduce(DataFrame.union, top_matches).join(
        rejected, ["row_id", "customer_id"], "left_anti"
    )
    best_matches = first_per_key(
        eligible.drop(*MATCH_FIELDS), ["row_id"], [tier_number(STANDARD_TIERS), "rank"]
    )
    return best_matches.select(
        "row_id", F.struct("customer_id", "match_type").alias("second")
    )
