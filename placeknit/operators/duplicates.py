"""Detect and merge duplicate locations within a table.

Two rows are duplicates if both have a ZIP and a name, and they match under a standard tier.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeknit.functions.text import BLANK_ZIP, null_if_empty
from placeknit.operators.cascade import STANDARD_TIERS, BEST_MATCH_COLUMNS
from placeknit.operators.graph import with_component
from placeknit.operators.joins import look_up, salted_join
from placeknit.operators.lineage import checkpoint, scratch_table
from placeknit.operators.ranking import first_per_key
from placeknit.operators.similarity_join import tier_number
from placeknit.operators.spellings import (
    is_identifiable,
    find_similar_spellings,
    spellings,
)


def find_duplicate_pairs(candidates: DataFrame) -> DataFrame:
    """Return all pairs of duplicate master rows with different customer ids, the lower ``master_row`` first."""
    members = checkpoint(
        spellings(candidates.filter(is_identifiable()), *BEST_MATCH_COLUMNS)
    )
    groups = checkpoint(members.select("spelling", "customer_id").distinct())
    group_pairs = find_similar_spellings(
        groups, groups.withColumnRenamed("customer_id", "other_customer_id")
    )
    other_members = members.toDF(*(f"other_{name}" for name in members.columns))
    rows = group_pairs.filter(F.col("customer_id") < F.col("other_customer_id"))
    for side, prefix in ((members, ""), (other_members, "other_")):
        rows = salted_join(
            scratch_table(rows), side, [f"{prefix}spelling", f"{prefix}customer_id"]
        )
    is_ordered = F.col("master_row") < F.col("other_master_row")
    pair_cols = [
        F.when(use_left, F.col(name))
        .otherwise(F.col(f"other_{name}"))
        .alias(f"{name}_{suffix}")
        for name in BEST_MATCH_COLUMNS
        for suffix, use_left in (("a", is_ordered), ("b", ~is_ordered))
    ]
    pairs = rows.select(*pair_cols, "match_type", "match_score")
    return first_per_key(
        pairs, ["master_row_a", "master_row_b"], [tier_number(STANDARD_TIERS)]
    )


def build_duplicate_edges(rows: DataFrame, node_col: str) -> DataFrame:
    """Build a sparse edge list over ``node_col`` with the same connectivity as all duplicate pairs.

    Rows that share a spelling link to its lowest node (the root), and only the roots are compared.
    """
    members = checkpoint(spellings(rows.filter(is_identifiable()), node_col))
    roots = checkpoint(members.groupBy("spelling").agg(F.min(node_col).alias("leader")))
    member_edges = look_up(members, roots, ["spelling"]).select("leader", node_col)
    root_edges = find_similar_spellings(
        roots, roots.withColumnRenamed("leader", node_col)
    ).select("leader", node_col)
    return member_edges.union(root_edges).filter(F.col("leader") < F.col(node_col))


def cluster_customers(candidates: DataFrame) -> DataFrame:
    """Cluster duplicate customers transitively, returning each with its cluster's lowest id and size."""
    customers = candidates.select("customer_id").distinct()
    return _build_clusters(
        customers, "customer_id", build_duplicate_edges(candidates, "customer_id")
    )


def cluster_locations(incoming: DataFrame) -> DataFrame:
    """Cluster identifiable incoming rows by transitive duplicates, counting rows and source systems per cluster."""
    rows = incoming.filter(is_identifiable()).select("row_id", "source_system")
    source_count = F.count_distinct("source_system").alias("n_sources")
    return _build_clusters(
        rows, "row_id", build_duplicate_edges(incoming, "row_id"), source_count
    ).drop("source_system")


def golden_records(candidates: DataFrame, clusters: DataFrame) -> DataFrame:
    """Build one record per cluster from the most frequent value of each text field and the first valid point."""
    fields = ["zip", "name", "address"]
    rows = checkpoint(
        look_up(
            candidates.select(*BEST_MATCH_COLUMNS, *fields, "point"),
            clusters,
            ["customer_id"],
        )
    )
    first_point = F.min_by(
        "point", F.when(F.col("point").isNotNull(), F.col("master_row"))
    )
    summary = rows.groupBy("cluster_id").agg(
        first_point["lat"].alias("latitude"),
        first_point["lon"].alias("longitude"),
        F.max("cluster_size").alias("n_customers"),
        F.count("*").alias("n_rows"),
    )
    value_counts = (
        rows.withColumn("zip", F.nullif("zip", F.lit(BLANK_ZIP)))
        .unpivot(["cluster_id", "master_row"], fields, "field", "value")
        .filter(null_if_empty(F.col("value")).isNotNull())
        .groupBy("cluster_id", "field", "value")
        .agg(F.struct(-F.count("*"), F.min("master_row")).alias("standing"))
    )
    most_frequent = value_counts.groupBy("cluster_id").agg(
        *(
            F.min_by("value", F.when(F.col("field") == field, F.col("standing"))).alias(
                field
            )
            for field in fields
        )
    )
    return summary.join(most_frequent, "cluster_id", "left").select(
        "cluster_id", *fields, *summary.columns[1:]
    )


def _build_clusters(
    rows: DataFrame, node_col: str, edges: DataFrame, *extra_aggs: Column
) -> DataFrame:
    labelled = checkpoint(with_component(rows, node_col, edges))
    clusters = labelled.groupBy("component").agg(
        F.min(node_col).alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        *extra_aggs,
    )
    return look_up(labelled, clusters, ["component"]).drop("component")
