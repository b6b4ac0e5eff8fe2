"""Tiered matching cascade for cleaned tables."""

from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeknit.operators.cleaning import GEO_CELL_COLUMNS
from placeknit.operators.lineage import checkpoint
from placeknit.operators.similarity_join import MATCH_SCHEMA, Tier
from placeknit.operators.text_search import search_best, search_blocks

GEO_CELL = Tier("lat-long", "name", 80, GEO_CELL_COLUMNS)
ADDRESS_IN_ZIP = Tier("address-zip", "match_key", 85, ("zip",))
ADDRESS_ANYWHERE = Tier("address-any", "match_key", 85)
NAME_IN_ZIP = Tier("name-zip", "name", 75, ("zip",))
STANDARD_TIERS = (GEO_CELL, ADDRESS_IN_ZIP)

BEST_MATCH_COLUMNS = ("master_row", "customer_id")
MATCH_COLUMNS = ("best_match", "match_score", "customer_id", "is_matched", "match_type")


def link(
    incoming: DataFrame,
    candidates: DataFrame,
    tiers: Sequence[Tier] = STANDARD_TIERS,
    carry: Sequence[str] = BEST_MATCH_COLUMNS,
) -> DataFrame:
    """Return every incoming row, keyed by ``row_id``, with its match and an ``is_matched`` flag.

    The best candidate's ``carry`` columns are added; the first one is the tiebreaker. Consecutive
    tiers with a blocking key share one shuffle on ZIP. An unblocked tier is far more expensive, so it
    runs as a separate join on only the rows that are still unmatched. All incoming columns are
    shuffled, so select the ones you need first.
    """
    candidates = candidates.filter(F.col("zip").isNotNull())
    if not tiers:
        fields = [*MATCH_SCHEMA, *(candidates.schema[name] for name in carry)]
        null_cols = {field.name: F.lit(None).cast(field.dataType) for field in fields}
        return incoming.withColumns({**null_cols, "is_matched": F.lit(False)})

    blocked_tiers = list(takewhile(lambda tier: tier.block, tiers))
    if blocked_tiers:
        linked = search_blocks(incoming, candidates, blocked_tiers, ["row_id"], carry)
    else:
        linked = search_best(incoming, candidates, tiers[0], ["row_id"], carry)
    linked = linked.withColumn("is_matched", F.col("match_type").isNotNull())

    remaining_tiers = tiers[max(len(blocked_tiers), 1) :]
    if not remaining_tiers:
        return linked
    linked = checkpoint(linked)
    unmatched = linked.filter(~F.col("is_matched")).select(*incoming.columns)
    return linked.filter("is_matched").unionByName(
        link(unmatched, candidates, remaining_tiers, carry)
    )


def get_unmatched_rows(incoming: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return incoming rows unmatched by the standard tiers, checkpointed for a second matching pass."""
    return checkpoint(
        link(incoming, candidates)
        .filter(~F.col("is_matched"))
        .select(*incoming.columns)
    )


def is_matched_by(tier: Tier) -> Column:
    return F.col("match_type").eqNullSafe(tier.label)


def attach_matches(
    rows: DataFrame, matches: DataFrame, join_key: str = "row_id"
) -> DataFrame:
    """Left-join match records onto ``rows``, marking rows without one as unmatched."""
    joined = rows.join(matches.select(join_key, *MATCH_COLUMNS), join_key, "left")
    return joined.withColumn("is_matched", F.coalesce("is_matched", F.lit(False)))
