"""Deduplicate rows into distinct spellings so that each is compared only once.

A spelling is the set of values that one standard tier compares: a row's cell and name, or its ZIP and
match key. Jobs that need all matching pairs, rather than just the best match, operate on spellings.
Duplicate rows then collapse to one entry instead of producing a quadratic number of pairs.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeknit.operators.cascade import STANDARD_TIERS
from placeknit.operators.cleaning import MATCH_FIELDS
from placeknit.operators.similarity_join import Tier, similar_pairs


def is_identifiable() -> Column:
    """Check that a cleaned row has the fields required for duplicate detection: a ZIP and a name."""
    return F.col("zip").isNotNull() & (F.col("name") != "")


def spellings(df: DataFrame, *keep_cols: str | Column) -> DataFrame:
    """Return one row per cleaned row and applicable tier, with ``keep_cols`` and the ``spelling`` struct."""
    tier_spellings = F.array(*map(_match_fields_for_tier, STANDARD_TIERS))
    return df.select(*keep_cols, F.explode(tier_spellings).alias("spelling")).filter(
        F.col("spelling").isNotNull()
    )


def get_customer_spellings(candidates: DataFrame) -> DataFrame:
    """Return each customer's distinct spellings, with the lowest ``master_row`` for each."""
    spellings_df = spellings(candidates, "master_row", "customer_id")
    return spellings_df.groupBy("spelling", "customer_id").agg(
        F.min("master_row").alias("master_row")
    )


def find_similar_spellings(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the pairs of left (``spelling``) and right (``other_spelling``) spellings that match under their tier.

    The output also includes the remaining columns of both sides, ``match_type`` and ``match_score``.
    """
    left_cols, right_cols = (
        [name for name in side.columns if name != "spelling"] for side in (left, right)
    )
    pairs = similar_pairs(
        left.select(*left_cols, "spelling.*"),
        right.select(*right_cols, "spelling.*"),
        STANDARD_TIERS,
        right_cols,
    )
    spelling = other_spelling = F.struct(*MATCH_FIELDS)
    for tier in STANDARD_TIERS:
        other_spelling = other_spelling.withField(
            tier.text, F.when(F.col(tier.text).isNotNull(), F.col("best_match"))
        )
    return pairs.select(
        *left_cols,
        spelling.alias("spelling"),
        other_spelling.alias("other_spelling"),
        *right_cols,
        "match_type",
        "match_score"
    )


def _match_fields_for_tier(tier: Tier) -> Column:
    """Build a struct of the match fields, nulling those the tier ignores. Return null if a required field is null."""
    has_required_fields = reduce(
        and_, (F.col(name).isNotNull() for name in tier.left_columns)
    )
    fields = (
        F.when(F.lit(name in tier.left_columns), F.col(name)).alias(name)
        for name in MATCH_FIELDS
    )
    return F.when(has_required_fields, F.struct(*fields))
