"""Cleaned views of both location tables, with one row per ``side`` and ``row_no``."""

from pyspark.sql import DataFrame, SparkSession

from placeknit.operators.totals import union_sides
from placeknit.plans import inputs


def clean_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized ZIP, name, address, match key and rounded coordinates for every row of both tables."""
    return _select_from_both_sides(
        spark, data_dir, "zip", "name", "address", "match_key", "lat", "lon"
    )


def clean_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw postal code with the five-digit ZIP used as its blocking key."""
    return _select_from_both_sides(spark, data_dir, "postal_code", "zip")


def clean_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw business name with the normalized name used for scoring."""
    return _select_from_both_sides(spark, data_dir, "customer_desc", "name")


def clean_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw street address with the normalized address used for scoring."""
    return _select_from_both_sides(spark, data_dir, "street_address", "address")


def clean_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unrounded coordinate pair with the geo cell that contains it."""
    return _select_from_both_sides(
        spark, data_dir, "exact_lat", "exact_lon", "lat", "lon"
    )


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's composite name and address key, which the address tiers match on."""
    return _select_from_both_sides(spark, data_dir, "match_key")


def _select_from_both_sides(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    master = inputs.master(spark, data_dir).withColumnRenamed("master_row", "row_no")
    column_renames = {"row_id": "row_no", "street_address_line_1": "street_address"}
    return union_sides(
        master,
        inputs.incoming(spark, data_dir).withColumnsRenamed(column_renames),
        "row_no",
        *columns
    )
