"""Profile the inputs before matching: data quality, block sizes and skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeknit.functions.numbers import (
    decimal_places,
    native_decimal_places,
    parse_double,
)
from placeknit.functions.text import BLANK_ZIP, strip_store_numbers
from placeknit.functions.times import utc_week_start
from placeknit.operators.cleaning import GEO_CELL_COLUMNS, clean_locations
from placeknit.operators.lineage import checkpoint
from placeknit.operators.ranking import with_row_number
from placeknit.operators.totals import (
    expand_rollup_levels,
    union_sides,
    unpivot_cases,
    total,
    pad_groups,
)
from placeknit.roles import LocationColumns, column

TEXT_FIELDS = ("zip", "name", "address")

# Distinct counts are exact up to 2 ** 14 values and have a standard error of 0.8% above that.
_SKETCH_BITS = 14


def profile_fields(df: DataFrame, columns: LocationColumns) -> DataFrame:
    """Profile each text field of a raw table for nulls, blanks and values changed by cleaning."""
    fields = [field for field in TEXT_FIELDS if getattr(columns, field)]
    raw_cols = [
        column(getattr(columns, field)).cast("string").alias(f"raw_{field}")
        for field in fields
    ]
    unpivot_expr = unpivot_cases(
        "field", {field: {"raw": f"raw_{field}", "clean": field} for field in fields}
    )
    values = clean_locations(df, columns, raw_cols).select(unpivot_expr)
    raw_counts = values.groupBy(
        "field", "raw", F.when(F.col("raw").isNotNull(), F.col("clean")).alias("clean")
    ).count()
    cleaned_stats = raw_counts.groupBy("field", "clean").agg(
        F.sum("count").alias("rows"),
        F.sum(F.when(F.col("raw") != F.col("clean"), F.col("count"))).alias("changed"),
        F.count("raw").alias("spellings"),
        F.max(F.length("raw")).alias("longest"),
    )
    is_blank = F.col("clean") == F.when(F.col("field") == "zip", BLANK_ZIP).otherwise(
        ""
    )
    return (
        pad_groups(cleaned_stats, "field", fields)
        .groupBy("field")
        .agg(
            total("rows").alias("n_rows"),
            total(F.when(F.col("clean").isNull(), F.col("rows"))).alias("n_null"),
            total(F.when(is_blank, F.col("rows"))).alias("n_blank"),
            total("changed").alias("n_changed"),
            total("spellings").alias("distinct_raw"),
            F.count("clean").alias("distinct_clean"),
            F.max("longest").alias("max_length"),
        )
    )


def profile_coordinate_precision(
    df: DataFrame, group_col: str, coordinate_cols: Sequence[str]
) -> DataFrame:
    """Count the values of each raw coordinate column by decimal places. Unparseable values count as 0 places.

    Typical values are handled in the JVM; the rest are deduplicated before being formatted in Python.
    """
    values = df.unpivot(group_col, list(coordinate_cols), "axis", "text")
    values = values.withColumn("number", parse_double(F.col("text").cast("string")))
    is_unparseable = F.col("text").isNotNull() & F.col("number").isNull()
    values = values.withColumn(
        "places",
        F.when(is_unparseable, 0).otherwise(native_decimal_places(F.col("number"))),
    )
    fallback_value = F.when(F.col("places").isNull(), F.col("number")).alias("unusual")
    counts = values.groupBy(group_col, "axis", "places", fallback_value).count()
    counts = counts.withColumn(
        "places", F.coalesce("places", decimal_places("unusual"))
    )
    return counts.groupBy(group_col, "axis", "places").agg(
        F.sum("count").alias("n_values")
    )


def rank_zips_by_first_seen(master: DataFrame) -> DataFrame:
    """Return row counts per master ZIP, ranked by first occurrence in ``first_seen_rank``."""
    zips = master.groupBy("zip").agg(
        F.min("master_row").alias("first_master_row"),
        F.count("*").alias("master_rows"),
        F.count("customer_id").alias("candidates"),
    )
    return with_row_number(
        zips.filter(F.col("zip").isNotNull()), ["first_master_row"], "first_seen_rank"
    )


def profile_zip_blocks(master: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return master, incoming and candidate pair counts for every ZIP in either table."""
    incoming_counts = (
        incoming.groupBy("zip")
        .agg(F.count("*").alias("incoming_rows"))
        .filter(F.col("zip").isNotNull())
    )
    count_cols = ["master_rows", "incoming_rows", "candidates"]
    blocks = (
        rank_zips_by_first_seen(master)
        .join(incoming_counts, "zip", "full")
        .fillna(0, count_cols)
    )
    pair_count = F.col("candidates") * F.col("incoming_rows")
    return blocks.select(
        "zip", *count_cols, pair_count.alias("pairs"), "first_seen_rank"
    )


def profile_geo_cells(master: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count master rows, customers, distinct names and incoming rows for every geo cell in the master."""
    aligned_incoming = incoming.withColumns(
        {"customer_id": F.lit(None), "name": F.lit(None)}
    )
    has_geo_cell = (
        F.col("zip").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )
    rows = union_sides(
        master, aligned_incoming, *GEO_CELL_COLUMNS, "customer_id", "name"
    )
    cells = rows.groupBy(*GEO_CELL_COLUMNS).agg(
        F.count_if(has_geo_cell & (F.col("side") == "master")).alias("master_rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("name").alias("distinct_names"),
        F.count_if(F.col("side") == "incoming").alias("incoming_rows"),
    )
    return cells.filter(F.col("master_rows") > 0)


def get_first_customer_per_key(candidates: DataFrame) -> DataFrame:
    """For each ZIP and match key, return the customer selected by tie-breaking and the customers it shadows."""
    customers = (
        candidates.filter(F.col("zip").isNotNull())
        .groupBy("zip", "match_key", "customer_id")
        .agg(F.min("master_row").alias("first_row"), F.count("*").alias("rows"))
    )
    first_customer = F.min_by("customer_id", "first_row")
    return customers.groupBy("zip", "match_key").agg(
        F.min("first_row").alias("master_row"),
        first_customer.alias("customer_id"),
        F.sum("rows").alias("n_rows"),
        F.sort_array(
            F.array_remove(F.collect_list("customer_id"), first_customer)
        ).alias("hidden_customers"),
    )


def find_chain_names(candidates: DataFrame, min_zips: int = 3) -> DataFrame:
    """Find names that occur in at least ``min_zips`` ZIPs, ignoring store numbers. These are unsafe for name-only matching."""
    branches = (
        candidates.filter(F.col("zip") != BLANK_ZIP)
        .groupBy(
            strip_store_numbers(F.col("name")).alias("base_name"), "zip", "customer_id"
        )
        .count()
    )
    branches = checkpoint(branches).filter(F.col("base_name") != "")
    per_zip = branches.groupBy("base_name", "zip").agg(F.count("*").alias("customers"))
    zip_counts = per_zip.groupBy("base_name").agg(
        F.count("*").alias("n_zips"),
        F.count_if(F.col("customers") > 1).alias("crowded_zips"),
    )
    customer_counts = branches.groupBy("base_name").agg(
        F.count_distinct("customer_id").alias("n_customers")
    )
    chains = zip_counts.filter(F.col("n_zips") >= min_zips).join(
        customer_counts, "base_name"
    )
    return chains.select("base_name", "n_zips", "n_customers", "crowded_zips")


def deduplicate_locations(incoming: DataFrame) -> DataFrame:
    """Deduplicate cleaned locations, adding row and source counts and first and last seen timestamps."""
    fields = (*TEXT_FIELDS, "lat", "lon")
    groups = incoming.groupBy(*fields).agg(
        F.min("row_id").alias("row_id"),
        F.count("*").alias("n_rows"),
        F.count_distinct("source_system").alias("n_sources"),
        F.min("observed_at").alias("first_seen"),
        F.max("observed_at").alias("last_seen"),
    )
    return groups.select(
        "row_id", *fields, "n_rows", "n_sources", "first_seen", "last_seen"
    )


def estimate_distinct_locations(incoming: DataFrame) -> DataFrame:
    """Estimate distinct (ZIP, match key) counts overall, per source system, and per source system and week.

    Weekly sketches are built once and merged for each rollup level. A merged theta sketch keeps the
    lowest hashes, so neither duplicates nor row order affect the estimate.
    """
    location_hash = F.xxhash64(F.coalesce("zip", F.lit("")), "match_key")
    weekly_sketches = incoming.groupBy(
        "source_system", utc_week_start(F.col("observed_at")).alias("week_start")
    ).agg(
        F.count("*").alias("rows"),
        F.theta_sketch_agg(location_hash, _SKETCH_BITS).alias("sketch"),
    )
    levels = expand_rollup_levels(
        weekly_sketches, {"source": "source_system", "week": "week_start"}
    )
    return levels.groupBy("level", "source_system", "week_start").agg(
        total("rows").alias("n_rows"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_BITS)).alias(
            "n_locations"
        ),
    )


def find_hot_keys(locations: DataFrame, min_fraction: float = 0.005) -> DataFrame:
    """Find the ZIPs, names and addresses that account for at least ``min_fraction`` of all rows.

    A single-pass, fixed-size frequent-items sketch selects candidate values. Only those are counted,
    so the long tail of rare values is never shuffled.
    """
    values = checkpoint(locations.select(*TEXT_FIELDS))
    frequent_items = values.freqItems(list(TEXT_FIELDS), min_fraction / 2).first()
    candidate_values = values.select(
        *(
            F.when(F.col(field).isin(items), F.col(field)).alias(field)
            for field, items in zip(TEXT_FIELDS, frequent_items)
        )
    )
    grouped = (
        candidate_values.unpivot([], list(TEXT_FIELDS), "field", "field_value")
        .dropna()
        .groupBy("field", "field_value")
    )
    return grouped.agg(F.count("*").alias("est_rows")).filter(
        F.col("est_rows") >= min_fraction * values.count() - 1e-9
    )
