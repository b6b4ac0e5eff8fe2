"""Propagate customer ids from matched locations to similar unmatched locations."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeknit.operators.joins import look_up
from placeknit.operators.lineage import checkpoint, scratch_table
from placeknit.operators.spellings import (
    is_identifiable,
    find_similar_spellings,
    spellings,
)


def propagate_matches(linked: DataFrame) -> DataFrame:
    """Return the unmatched rows that are transitively connected to a matched row through duplicates.

    ``hops`` is the shortest path length, and ``customer_id`` is the lowest id at that distance.
    Runs a multi-source breadth-first search from all matched rows over the graph of
    spellings, stopping when an iteration reaches no new rows.
    """
    row_spellings = checkpoint(
        spellings(
            linked.filter(is_identifiable()), "row_id", "customer_id", "is_matched"
        )
    )
    unmatched = scratch_table(
        row_spellings.filter(~F.col("is_matched")).select("row_id", "spelling")
    )
    vertices = checkpoint(
        row_spellings.groupBy("spelling").agg(F.every("is_matched").alias("is_settled"))
    )
    edges = find_similar_spellings(
        vertices.filter(~F.col("is_settled")).select("spelling"),
        vertices.select("spelling"),
    )
    edges = scratch_table(edges.select("spelling", "other_spelling"))

    min_customer_id = F.min("customer_id").alias("customer_id")
    frontier = row_spellings.filter("is_matched")
    levels = []
    for hops in count(1):
        frontier_labels = frontier.groupBy(
            F.col("spelling").alias("other_spelling")
        ).agg(min_customer_id)
        propagated_labels = (
            frontier_labels.join(edges, "other_spelling")
            .groupBy("spelling")
            .agg(min_customer_id)
        )
        reached = (
            look_up(unmatched, propagated_labels, ["spelling"])
            .groupBy("row_id")
            .agg(min_customer_id)
        )
        # The duplicate relation is symmetric, so only rows from the previous two levels can be revisited.
        for visited in levels[-2:]:
            reached = reached.join(visited, "row_id", "left_anti")
        levels.append(scratch_table(reached.withColumn("hops", F.lit(hops))))
        if levels[-1].isEmpty():
            return reduce(DataFrame.union, levels)
        frontier = levels[-1].join(unmatched, "row_id")
