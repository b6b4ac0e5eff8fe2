"""Allocate new customer ids and split ids that are shared by multiple locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeknit.operators.cascade import BEST_MATCH_COLUMNS
from placeknit.operators.cleaning import MATCH_FIELDS
from placeknit.operators.duplicates import build_duplicate_edges
from placeknit.operators.graph import with_component
from placeknit.operators.joins import look_up
from placeknit.operators.lineage import scratch_table, stores_result
from placeknit.operators.ranking import with_row_number

# New customer ids are allocated from a range of 2 ** _ID_RANGE_BITS ids that the master does not use.
_ID_RANGE_BITS = 36


def find_unused_id_range(customers: DataFrame) -> int:
    """Return the start of the lowest non-negative id range that contains no existing customer id."""
    used_ranges = (
        customers.select(F.shiftright("customer_id", _ID_RANGE_BITS).alias("id"))
        .filter("id >= 0")
        .distinct()
    )
    next_ranges = used_ranges.select(F.col("id") + 1)
    return (
        customers.sparkSession.range(1)
        .union(next_ranges)
        .subtract(used_ranges)
        .agg(F.min("id"))
        .first()[0]
        << _ID_RANGE_BITS
    )


@stores_result
def places_of_shared_ids(candidates: DataFrame) -> DataFrame:
    """Return rows whose ``customer_id`` spans multiple locations, with ``place_no`` and ``new_customer_id``.

    Rows with a blank name are excluded. Two rows with the same id belong to one location if a standard tier matches them,
    directly or transitively, ignoring ZIP. Locations are numbered by their lowest ``master_row``, and the first keeps the id.
    """
    named = scratch_table(
        candidates.filter(F.col("name") != "").select(
            *BEST_MATCH_COLUMNS, *MATCH_FIELDS
        )
    )
    duplicate_ids = (
        named.groupBy("customer_id")
        .count()
        .filter(F.col("count") > 1)
        .select("customer_id")
    )
    # Overwrite the ZIP with the customer id so that the id becomes the blocking key.
    rows = look_up(named, duplicate_ids, ["customer_id"]).withColumn(
        "zip", F.col("customer_id").cast("string")
    )
    clustered = scratch_table(
        with_component(
            rows.select(*BEST_MATCH_COLUMNS),
            "master_row",
            build_duplicate_edges(rows, "master_row"),
        )
    )

    locations = clustered.groupBy("customer_id", "component").agg(
        F.min("master_row").alias("first_row")
    )
    locations = with_row_number(locations, ["customer_id", "first_row"], "position")
    customer_stats = locations.groupBy("customer_id").agg(
        F.min("position").alias("first"), F.count("*").alias("n_places")
    )
    place_no = (F.col("position") - F.col("first") + 1).cast("int")
    new_id = F.when(place_no == 1, F.col("customer_id")).otherwise(
        F.col("position") + find_unused_id_range(candidates)
    )
    shared_id_locations = look_up(
        locations, customer_stats.filter(F.col("n_places") > 1), ["customer_id"]
    )
    id_mapping = shared_id_locations.select(
        "component", place_no.alias("place_no"), new_id.alias("new_customer_id")
    )
    return look_up(clustered, id_mapping, ["component"]).select(
        *BEST_MATCH_COLUMNS, "place_no", "new_customer_id"
    )
