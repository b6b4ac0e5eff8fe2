"""Summary reports and parameter sweeps for a linkage run."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeknit.operators.auditing import compare_tier_matches
from placeknit.operators.cascade import (
    ADDRESS_IN_ZIP,
    GEO_CELL,
    BEST_MATCH_COLUMNS,
    link,
    is_matched_by,
)
from placeknit.operators.cleaning import (
    GEO_CELL_COLUMNS,
    MATCH_FIELDS,
    clean_locations,
    geo_cell,
)
from placeknit.operators.lineage import checkpoint
from placeknit.operators.ranking import sample_per_key, with_row_number
from placeknit.operators.similarity_join import find_best_matches_per_tier
from placeknit.operators.totals import (
    expand_rollup_levels,
    union_sides,
    side_count_aggs,
    unpivot_cases,
    total,
)
from placeknit.roles import INCOMING_COLUMNS


def tier_count_aggs() -> list[Column]:
    """Return the ``n_rows``, ``geo_matches`` and ``address_matches`` aggregate expressions for linked rows."""
    return [
        F.count("*").alias("n_rows"),
        F.count_if(is_matched_by(GEO_CELL)).alias("geo_matches"),
        F.count_if(is_matched_by(ADDRESS_IN_ZIP)).alias("address_matches"),
    ]


def tier_count_rollup_aggs() -> list[Column]:
    """Return aggregate expressions that roll up the counts produced by :func:`tier_count_aggs`."""
    return [
        total(name).alias(name) for name in ("n_rows", "geo_matches", "address_matches")
    ]


def match_rate() -> Column:
    return F.try_divide(_matches(), F.col("n_rows")).alias("match_rate")


def compute_match_counts(
    linked: DataFrame, state_col: str = "state_province_name"
) -> DataFrame:
    """Compute row counts, matches per tier and mean score: overall, per source, and per source and state."""
    state_counts = linked.groupBy(
        "source_system", F.upper(F.trim(state_col)).alias("state")
    ).agg(*tier_count_aggs(), F.sum("match_score").alias("scores"))
    rollup_levels = expand_rollup_levels(
        state_counts, {"source": "source_system", "state": "state"}
    )
    counts = rollup_levels.groupBy("level", "source_system", "state").agg(
        *tier_count_rollup_aggs(), F.sum("scores").alias("scores")
    )
    mean_score = F.try_divide(F.col("scores"), _matches()).alias("mean_score")
    return counts.select("*", _unmatched(), match_rate(), mean_score).drop("scores")


def estimate_match_rates(
    raw_incoming: DataFrame, candidates: DataFrame, sample_size: int = 2000
) -> DataFrame:
    """Estimate each source's match rate from a sample of its raw rows. Only the sample is cleaned and linked."""
    sample = checkpoint(
        sample_per_key(raw_incoming, "source_system", "row_id", sample_size)
    )
    keep_cols = ["row_id", "source_system", "n_rows"]
    linked = link(
        clean_locations(sample, INCOMING_COLUMNS, keep_cols).select(
            *keep_cols, *MATCH_FIELDS
        ),
        candidates,
    )
    return linked.groupBy("source_system", "n_rows").agg(
        F.count("*").alias("sample_rows"),
        F.avg(F.col("is_matched").cast("double")).alias("est_match_rate"),
    )


def compute_customer_coverage(linked: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute match and source counts, first and last seen, mean score and most common name per known customer."""
    columns = "customer_id", "source_system", "observed_at", "match_score", "name"
    matches = checkpoint(linked.filter("is_matched").select(*columns))
    match_stats = matches.groupBy("customer_id").agg(
        F.count("*").alias("n_matches"),
        F.count_distinct("source_system").alias("n_sources"),
        F.min("observed_at").alias("first_seen"),
        F.max("observed_at").alias("last_seen"),
        F.avg("match_score").alias("mean_score"),
    )
    name_counts = (
        matches.filter(F.col("name") != "").groupBy("customer_id", "name").count()
    )
    top_names = name_counts.groupBy("customer_id").agg(
        F.min_by("name", F.struct(-F.col("count"), "name")).alias("usual_name")
    )
    customers = candidates.select("customer_id").distinct()
    coverage = customers.join(match_stats, "customer_id", "left").join(
        top_names, "customer_id", "left"
    )
    return coverage.fillna(0, ["n_matches", "n_sources"])


def source_overlap(linked: DataFrame) -> DataFrame:
    """Compute customer counts, shared customers and Jaccard similarity for every pair of sources.

    Customers with the same set of sources are aggregated first, so only distinct sets are exploded
    into pairs. The size of a set is bounded by the number of sources in the report.
    """
    source_customers = checkpoint(
        linked.select("source_system", "customer_id")
        .dropna(subset="source_system")
        .distinct()
    )
    sources = source_customers.groupBy("source_system").agg(
        F.count("customer_id").alias("customers")
    )
    sources = with_row_number(sources, ["source_system"], "number")
    preceding_numbers = F.explode(F.sequence(F.lit(1), F.col("number") - 1))
    pairs = (
        sources.filter(F.col("number") > 1)
        .withColumn("number", preceding_numbers)
        .toDF("source_b", "customers_b", "number")
    )
    pairs = pairs.join(sources.toDF("source_a", "customers_a", "number"), "number")

    source_sets = (
        source_customers.dropna()
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_list("source_system")).alias("senders"))
    )
    shared_counts = (
        source_sets.groupBy("senders")
        .count()
        .withColumn("source_a", F.explode("senders"))
        .withColumn("source_b", F.explode("senders"))
        .groupBy("source_a", "source_b")
        .agg(F.sum("count").alias("shared_customers"))
    )
    union_size = F.col("customers_a") + F.col("customers_b") - F.col("shared_customers")
    return (
        pairs.join(shared_counts, ["source_a", "source_b"], "left")
        .fillna(0, "shared_customers")
        .select(
            "source_a", "source_b", "customers_a", "customers_b", "shared_customers"
        )
        .withColumn("jaccard", F.try_divide(F.col("shared_customers"), union_size))
    )


def sweep_thresholds(
    incoming: DataFrame,
    candidates: DataFrame,
    thresholds: Sequence[int] = (75, 80, 85, 90, 95, 100),
) -> DataFrame:
    """Count the cascade's matches for every pair of thresholds, and the rows that would switch customer.

    A tier's best match does not depend on its threshold, so each tier runs once at the lowest
    threshold and the grid is evaluated against a histogram of the scores.
    """
    min_threshold = min(*thresholds, GEO_CELL.threshold, ADDRESS_IN_ZIP.threshold)
    histogram = compare_tier_matches(incoming, candidates, min_threshold).groupBy(
        F.floor(F.coalesce("geo_score", F.lit(-1.0))).alias("geo"),
        F.floor(F.coalesce("address_score", F.lit(-1.0))).alias("address"),
        (F.col("geo_customer_id") != F.col("address_customer_id")).alias(
            "tiers_disagree"
        ),
    )
    row_count_df = incoming.agg(F.count("*").alias("n_rows"))
    grid = histogram.count().unionByName(row_count_df, allowMissingColumns=True)
    for name in ("geo_threshold", "address_threshold"):
        grid = grid.withColumn(name, F.explode(F.lit(list(thresholds))))

    def select_tier(
        geo_threshold: Column | float, address_threshold: Column | float
    ) -> Column:
        return F.when(F.col("geo") >= geo_threshold, "geo").when(
            F.col("address") >= address_threshold, "address"
        )

    def count_rows_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("count")))

    selected_tier = select_tier(F.col("geo_threshold"), F.col("address_threshold"))
    baseline_tier = select_tier(GEO_CELL.threshold, ADDRESS_IN_ZIP.threshold)
    outcomes = grid.groupBy("geo_threshold", "address_threshold").agg(
        count_rows_where(selected_tier == "geo").alias("geo_matches"),
        count_rows_where(selected_tier == "address").alias("address_matches"),
        count_rows_where(
            (selected_tier != baseline_tier) & F.col("tiers_disagree")
        ).alias("switched"),
        F.sum("n_rows").alias("n_rows"),
    )
    return outcomes.select(*outcomes.columns[:4], _unmatched(), "switched")


def sweep_precisions(
    incoming: DataFrame, candidates: DataFrame, precisions: Sequence[int] = range(6)
) -> DataFrame:
    """Count cells, candidate pairs and cascade matches per coordinate precision, sharing one shuffle by ZIP."""
    cell_cols = {
        f"{axis}{decimals}": value
        for decimals in precisions
        for axis, value in geo_cell(decimals).items()
    }
    fields = ["zip", "name", "match_key", *cell_cols]
    incoming = checkpoint(incoming.withColumns(cell_cols).select("row_id", *fields))
    candidates = checkpoint(
        candidates.withColumns(cell_cols).select(*BEST_MATCH_COLUMNS, *fields)
    )
    outcomes = _count_outcomes_by_precision(incoming, candidates, precisions)
    report = outcomes.join(
        _count_cells_by_precision(incoming, candidates, precisions), "decimals", "left"
    ).fillna(0)
    return report.select(
        "decimals", "cells", "geo_pairs", "geo_matches", "address_matches", _unmatched()
    )


def _count_outcomes_by_precision(
    incoming: DataFrame, candidates: DataFrame, precisions: Sequence[int]
) -> DataFrame:
    """Count rows by their set of matching tiers, then derive the match counts for each precision."""
    tiers = [
        replace(
            GEO_CELL,
            label=str(decimals),
            block=("zip", f"lat{decimals}", f"lon{decimals}"),
        )
        for decimals in precisions
    ]
    best_matches = find_best_matches_per_tier(
        incoming, candidates, [*tiers, ADDRESS_IN_ZIP], ["row_id"], ["master_row"]
    )
    matched_tiers = best_matches.groupBy("row_id").agg(
        F.sort_array(F.collect_list("match_type")).alias("tiers")
    )
    row_count_df = incoming.agg(F.count("*").alias("n_rows"))
    counts = (
        matched_tiers.groupBy("tiers")
        .count()
        .unionByName(row_count_df, allowMissingColumns=True)
    )

    is_geo_match = F.array_contains("tiers", F.col("decimals").cast("string"))
    is_address_match = ~is_geo_match & F.array_contains("tiers", ADDRESS_IN_ZIP.label)
    per_precision = counts.withColumn("decimals", F.explode(F.lit(list(precisions))))
    return per_precision.groupBy("decimals").agg(
        total(F.when(is_geo_match, F.col("count"))).alias("geo_matches"),
        total(F.when(is_address_match, F.col("count"))).alias("address_matches"),
        F.sum("n_rows").alias("n_rows"),
    )


def _count_cells_by_precision(
    incoming: DataFrame, candidates: DataFrame, precisions: Sequence[int]
) -> DataFrame:
    cells = unpivot_cases(
        "decimals",
        {
            decimals: {"lat": f"lat{decimals}", "lon": f"lon{decimals}"}
            for decimals in precisions
        },
    )
    cell_sizes = (
        union_sides(candidates, incoming, "zip", cells)
        .dropna()
        .groupBy("decimals", *GEO_CELL_COLUMNS)
        .agg(*side_count_aggs())
    )
    pair_count = F.sum(F.col("master_rows") * F.col("incoming_rows")).alias("geo_pairs")
    return (
        cell_sizes.filter(F.col("master_rows") > 0)
        .groupBy("decimals")
        .agg(F.count("*").alias("cells"), pair_count)
    )


def _matches() -> Column:
    return F.col("geo_matches") + F.col("address_matches")


def _unmatched() -> Column:
    return (F.col("n_rows") - _matches()).alias("unmatched")
