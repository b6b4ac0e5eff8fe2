"""Customer master change tracking: current state, SCD Type 2 history and point-in-time matching."""

from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeknit.functions.times import period_number
from placeknit.operators.cascade import STANDARD_TIERS, link
from placeknit.operators.cleaning import MATCH_FIELDS, clean_locations
from placeknit.operators.joins import LookupTable
from placeknit.operators.lineage import checkpoint
from placeknit.operators.ranking import first_per_key
from placeknit.operators.similarity_join import PairCondition, Tier
from placeknit.roles import MASTER_COLUMNS

RECORD_FIELDS = (
    "postal_code",
    "customer_desc",
    "street_address",
    "latitude_coordinate",
    "longitude_coordinate",
    "region",
)

_MAX_TIMESTAMP = 2**63 - 1


def build_initial_state(master: DataFrame) -> DataFrame:
    """Return each customer's first master row as a change record that sorts before all other changes."""
    customers = master.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "master_row", *RECORD_FIELDS
    )
    return first_per_key(customers, ["customer_id"], ["master_row"]).select(
        F.lit(None).cast("bigint").alias("change_id"),
        "customer_id",
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(False).alias("is_deleted"),
        *RECORD_FIELDS,
    )


def deciding_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per customer by ``changed_at``, breaking ties by the highest ``change_id``.

    Deletes are kept as tombstones, so a late-arriving older change cannot restore a deleted customer.
    Applying this incrementally to its own output plus new changes is equivalent to processing all changes at once.
    """
    change = F.struct("change_id", "changed_at", "is_deleted", *RECORD_FIELDS)
    latest = F.max_by(change, F.struct("changed_at", "change_id")).alias("latest")
    return changes.groupBy("customer_id").agg(latest).select("customer_id", "latest.*")


def state_to_candidates(state: DataFrame) -> DataFrame:
    """Return the non-deleted customers in ``state``, cleaned for matching."""
    active = state.filter(~F.col("is_deleted"))
    return clean_locations(active, MASTER_COLUMNS, ["customer_id"]).select(
        "customer_id", *MATCH_FIELDS
    )


def build_master_history(
    master: DataFrame, changes: DataFrame, period: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Build the SCD Type 2 customer history, with ``valid_from`` inclusive and ``valid_to`` exclusive.

    The change log may be skewed towards one customer, so windows over the changes are partitioned by customer
    and ``period``. One summary row per period carries version counts and end times across period boundaries.
    """
    change_log = build_initial_state(master).unionByName(changes)
    events = first_per_key(
        change_log, ["customer_id", "changed_at"], [F.bitwise_not("change_id")]
    )
    events = checkpoint(
        events.withColumn(
            "period",
            F.coalesce(
                period_number(F.col("changed_at"), period), F.lit(-_MAX_TIMESTAMP)
            ),
        )
    )
    version_count = F.count_if(~F.col("is_deleted"))
    customer_window = Window.partitionBy("customer_id").orderBy("period")
    periods = events.groupBy("customer_id", "period").agg(
        version_count.alias("opened"), F.min("changed_at").alias("start")
    )
    periods = periods.select(
        "customer_id",
        "period",
        (F.sum("opened").over(customer_window) - F.col("opened")).alias(
            "opened_before"
        ),
        F.lead("start").over(customer_window).alias("next_start"),
    )
    period_window = Window.partitionBy("customer_id", "period").orderBy("changed_at")
    versions = events.join(periods, ["customer_id", "period"]).select(
        "customer_id",
        (F.col("opened_before") + version_count.over(period_window))
        .cast("int")
        .alias("version_no"),
        F.col("changed_at").alias("valid_from"),
        F.coalesce(F.lead("changed_at").over(period_window), "next_start").alias(
            "valid_to"
        ),
        "change_id",
        *RECORD_FIELDS,
        "is_deleted",
    )
    return versions.filter(~F.col("is_deleted")).drop("is_deleted")


def link_as_of(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Link each row against the versions valid at its ``observed_at``, or the current versions if that is null.

    ZIPs whose customers change often are split into as many time buckets (``era``) as the average number of
    versions per customer. Each row is then compared with roughly one version per customer in its ZIP.
    """
    versions = clean_locations(
        history, MASTER_COLUMNS, ["customer_id", "version_no", "valid_from", "valid_to"]
    )
    since = F.coalesce(F.unix_micros("valid_from"), F.lit(-_MAX_TIMESTAMP)).alias(
        "since"
    )
    until = F.coalesce(F.unix_micros("valid_to"), F.lit(_MAX_TIMESTAMP)).alias("until")
    versions = checkpoint(
        versions.select("customer_id", "version_no", since, until, *MATCH_FIELDS)
    )
    seen = F.coalesce(F.unix_micros("observed_at"), F.lit(_MAX_TIMESTAMP - 1)).alias(
        "seen"
    )

    change_time = F.nullif("since", F.lit(-_MAX_TIMESTAMP)).cast("double")
    time_buckets = versions.groupBy("zip").agg(
        F.floor(F.count("*") / F.count_distinct("customer_id")).alias("eras"),
        F.min(change_time).alias("first_change"),
        (F.max(change_time) - F.min(change_time) + 1).alias("span"),
    )
    time_buckets = LookupTable(time_buckets.filter(F.col("eras") > 1), ["zip"])

    def to_bucket(time_col: str) -> Column:
        elapsed_fraction = F.greatest(
            (F.col(time_col) - F.col("first_change")) / F.col("span"), F.lit(0.0)
        )
        return F.coalesce(
            F.floor(F.least(elapsed_fraction * F.col("eras"), F.col("eras") - 1)),
            F.lit(0),
        )

    rows = incoming.select("row_id", seen, *MATCH_FIELDS)
    rows = time_buckets.attach(rows, "left").select(
        *rows.columns, to_bucket("seen").alias("era")
    )
    versions = time_buckets.attach(versions, "left").withColumn(
        "era", F.explode(F.sequence(to_bucket("since"), to_bucket("until")))
    )
    as_of_condition = PairCondition(("seen",), ("since", "until"), _is_valid_at)
    tiers = [
        Tier(
            tier.label, tier.text, tier.threshold, (*tier.block, "era"), as_of_condition
        )
        for tier in STANDARD_TIERS
    ]
    linked = link(rows, versions, tiers, carry=["customer_id", "version_no"])
    return linked.select(
        "row_id", "customer_id", "version_no", "match_score", "match_type"
    )


def _is_valid_at(seen: np.ndarray, since: np.ndarray, until: np.ndarray) -> np.ndarray:
    return (since <= seen) & (seen < until)
