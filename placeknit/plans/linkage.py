"""Queries that link incoming locations to customers."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeknit.functions.text import token_sort_key, standard_address
from placeknit.jobs.csv_linkage import preview_result
from placeknit.operators import (
    assignment,
    cascade,
    drift,
    matching,
    propagation,
    word_matching,
)
from placeknit.operators.cascade import (
    ADDRESS_ANYWHERE,
    MATCH_COLUMNS,
    NAME_IN_ZIP,
    STANDARD_TIERS,
    BEST_MATCH_COLUMNS,
    link,
)
from placeknit.operators.cleaning import (
    MATCH_FIELDS,
    clean_locations,
    replace_cleaned_field,
)
from placeknit.operators.lineage import removing_shuffle_files, stores_result
from placeknit.operators.text_search import search_approximately
from placeknit.operators.zip_order import link_in_zip_order
from placeknit.plans import inputs
from placeknit.roles import INCOMING_COLUMNS
from placeknit.sources.tables import read_table

TRUSTED_SOURCE = "map_listings"

_MATCH_COLUMNS = ("best_match", "match_score", "customer_id", "match_type")


def match_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all locations, matched by name within the geo cell, or else by name and address within the ZIP."""
    return matching.match_locations(
        *inputs.raw_locations(spark, data_dir), keep_all=True
    )


def matched_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same linkage as :func:`match_locations`, dropping unmatched locations."""
    return matching.match_locations(*inputs.raw_locations(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five matched locations as a quick check of a run."""
    return preview_result(matched_only(spark, data_dir))


def match_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only each location's row id and match columns, for storing alongside the input."""
    return inputs.linked(spark, data_dir).select("row_id", *MATCH_COLUMNS)


def attach_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw incoming location with its match columns appended."""
    _, incoming = inputs.raw_locations(spark, data_dir)
    return cascade.attach_matches(
        incoming, inputs.linked(spark, data_dir).filter("is_matched")
    )


def match_locations_zip_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the output of a sequential ZIP-by-ZIP matcher, for compatibility with existing links."""
    linked = link_in_zip_order(
        inputs.probes(spark, data_dir), inputs.master(spark, data_dir)
    )
    return linked.filter("is_matched").select("row_id", *_MATCH_COLUMNS, "master_zip")


def match_locations_cross_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cascade with a final cross-ZIP tier, for locations whose ZIP is wrong or missing."""
    return inputs.linked(
        spark, data_dir, tiers=(*STANDARD_TIERS, ADDRESS_ANYWHERE)
    ).select("row_id", *MATCH_COLUMNS)


def zip_order_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links that would change when migrating from ZIP-by-ZIP linkage to the cross-ZIP cascade."""

    def compute_zip_order_links() -> DataFrame:
        linked = link_in_zip_order(
            inputs.probes(spark, data_dir), inputs.master(spark, data_dir)
        )
        return linked.select("row_id", "customer_id")

    # Keep only each run's materialized links, so the second run can reuse the disk space of the first.
    with removing_shuffle_files(spark):
        old_links = stores_result(compute_zip_order_links)()
        new_links = stores_result(match_locations_cross_zip)(spark, data_dir)
    return drift.changed_links(old_links, new_links)


def approx_cross_zip_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find most cross-ZIP matches by approximate search, at near-linear cost and with no false positives."""
    candidates = inputs.candidates(spark, data_dir).filter(F.col("zip").isNotNull())
    unmatched = cascade.get_unmatched_rows(inputs.probes(spark, data_dir), candidates)
    matches = search_approximately(
        unmatched, candidates, ADDRESS_ANYWHERE, BEST_MATCH_COLUMNS
    )
    return matches.filter(F.col("master_row").isNotNull()).select(
        "row_id", *BEST_MATCH_COLUMNS, "match_score"
    )


def match_locations_name_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cascade with a final name-only tier within the ZIP."""
    return inputs.linked(spark, data_dir, tiers=(*STANDARD_TIERS, NAME_IN_ZIP)).select(
        "row_id", *MATCH_COLUMNS
    )


def match_without_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match with no coordinate columns configured, so only the address tier runs."""
    columns = replace(INCOMING_COLUMNS, lat=None, lon=None)
    matches = matching.match_locations(
        *inputs.raw_locations(spark, data_dir), incoming_columns=columns
    )
    return matches.select("row_id", "latitude", "longitude", *_MATCH_COLUMNS)


def match_without_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match with no address column configured, so only the geo tier runs, here on whole-degree cells."""
    columns = replace(INCOMING_COLUMNS, address=None)
    matches = matching.match_locations(
        *inputs.raw_locations(spark, data_dir), incoming_columns=columns, decimals=0
    )
    return matches.select(
        "row_id", "street_address_line_1", "latitude", "longitude", *_MATCH_COLUMNS
    )


def best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most similar master name for each incoming name, without cleaning or blocking."""
    return matching.best_match(
        *inputs.raw_locations(spark, data_dir), "customer_desc", "customer_desc"
    )


def exact_key_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match exactly on cleaned name and address, as a high-precision first pass that needs no ZIP."""
    return word_matching.match_exact_keys(
        inputs.incoming(spark, data_dir), inputs.candidates(spark, data_dir)
    )


def match_sorted_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cascade on token-sorted names, ignoring word order and legal suffixes."""
    sides = inputs.probes(spark, data_dir, "address"), inputs.candidates(
        spark, data_dir
    )
    linked = link(
        *(
            replace_cleaned_field(side, "name", token_sort_key(F.col("name")))
            for side in sides
        )
    )
    return linked.select("row_id", *MATCH_COLUMNS)


def match_standard_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cascade on addresses with standardised street suffixes, directionals and unit designators."""
    sides = inputs.probes(spark, data_dir, "address"), inputs.candidates(
        spark, data_dir
    )
    linked = link(
        *(
            replace_cleaned_field(side, "address", standard_address(F.col("address")))
            for side in sides
        )
    )
    return linked.select(
        "row_id", F.col("address").alias("standard_address"), *MATCH_COLUMNS
    )


def match_weighted_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match across all ZIPs on shared tokens, giving rare tokens the most weight."""
    return word_matching.match_weighted_words(
        inputs.incoming(spark, data_dir), inputs.candidates(spark, data_dir)
    )


def link_sources(
    spark: SparkSession, data_dir: str, trusted: str = TRUSTED_SOURCE
) -> DataFrame:
    """Link all other source systems to one trusted source, for use when there is no customer master."""
    incoming = read_table(spark, data_dir, "incoming_locations")
    is_trusted = F.col("source_system").eqNullSafe(trusted)
    listings = clean_locations(
        incoming.filter(is_trusted),
        INCOMING_COLUMNS,
        [F.col("row_id").alias("listing_row_id")],
    )
    other_sources = clean_locations(
        incoming.filter(~is_trusted), INCOMING_COLUMNS, ["row_id", "source_system"]
    )
    linked = link(
        other_sources.select("row_id", "source_system", *MATCH_FIELDS),
        listings,
        carry=["listing_row_id"],
    )
    linked = linked.filter("is_matched")
    return linked.select(
        "row_id",
        "source_system",
        "listing_row_id",
        "best_match",
        "match_score",
        "match_type",
    )


def one_to_one_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match at most one row per customer and source system; displaced rows fall back to their next-best match."""
    return assignment.match_one_to_one(
        inputs.incoming(spark, data_dir), inputs.candidates(spark, data_dir)
    )


def propagate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively propagate customer ids from matched locations to similar unmatched ones."""
    return propagation.propagate_matches(inputs.linked(spark, data_dir))
