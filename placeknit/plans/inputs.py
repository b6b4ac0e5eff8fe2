"""Load the input tables from a data directory and clean them for the operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeknit.operators.cascade import STANDARD_TIERS, link
from placeknit.operators.cleaning import MATCH_FIELDS, clean_locations
from placeknit.operators.similarity_join import Tier
from placeknit.roles import INCOMING_COLUMNS, MASTER_COLUMNS
from placeknit.sources.tables import read_table


def incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming locations with both raw and normalized columns."""
    return clean_locations(
        read_table(spark, data_dir, "incoming_locations"), INCOMING_COLUMNS, ["*"]
    )


def probes(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Load the incoming locations with only the columns needed for matching, plus ``extra_cols``."""
    return incoming(spark, data_dir).select("row_id", *MATCH_FIELDS, *extra_cols)


def master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer master with both raw and normalized columns."""
    return clean_locations(
        read_table(spark, data_dir, "master_locations"), MASTER_COLUMNS, ["*"]
    )


def candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the master rows that have a non-null customer ID."""
    customers = read_table(spark, data_dir, "master_locations").filter(
        F.col("customer_id").isNotNull()
    )
    return clean_locations(customers, MASTER_COLUMNS, ["*"])


def linked(
    spark: SparkSession,
    data_dir: str,
    *extra_cols: str,
    tiers: Sequence[Tier] = STANDARD_TIERS
) -> DataFrame:
    """Link all incoming locations to the master, passing ``extra_cols`` through to the result."""
    return link(
        probes(spark, data_dir, *extra_cols), candidates(spark, data_dir), tiers
    )


def raw_locations(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the master and incoming location tables without cleaning them."""
    return read_table(spark, data_dir, "master_locations"), read_table(
        spark, data_dir, "incoming_locations"
    )


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviewed_pairs")


def postal_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "postal_areas")
