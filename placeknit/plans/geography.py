"""Geospatial queries on locations."""

from pyspark.sql import DataFrame, SparkSession

from placeknit.jobs import address_validation
from placeknit.operators import geocoding, sites, spatial
from placeknit.plans import inputs
from placeknit.sources.folders import make_work_path
from placeknit.sources.tables import read_table


def match_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match by name against customers within 150 metres, avoiding misses from cell boundaries or incorrect ZIPs."""
    return spatial.match_within_radius(
        inputs.incoming(spark, data_dir), inputs.candidates(spark, data_dir)
    )


def match_repaired_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry unmatched locations using the ZIP inferred from their coordinates."""
    sides = inputs.incoming(spark, data_dir), inputs.candidates(spark, data_dir)
    return geocoding.match_repaired_zip(*sides, inputs.postal_areas(spark, data_dir))


def validate_addresses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each incoming address against the ZIP reference table, and quarantine invalid rows."""
    quarantine_path = f"{output or make_work_path(spark, 'addresses')}/quarantine"
    incoming = read_table(spark, data_dir, "incoming_locations")
    return address_validation.validate_addresses(
        incoming, inputs.postal_areas(spark, data_dir), quarantine_path
    )


def repair_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix swapped latitude/longitude pairs and missing longitude signs in the incoming coordinates."""
    return geocoding.repair_coordinates(
        inputs.incoming(spark, data_dir), inputs.postal_areas(spark, data_dir)
    )


def geocode_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode locations with missing coordinates from their customer, street or ZIP."""
    sides = inputs.incoming(spark, data_dir), inputs.master(spark, data_dir)
    return geocoding.geocode(*sides, inputs.postal_areas(spark, data_dir))


def reverse_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest known street address within 500 metres of each incoming point."""
    return geocoding.reverse_geocode(
        inputs.incoming(spark, data_dir), inputs.master(spark, data_dir)
    )


def nearest_postal_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest ZIP, town and state for each incoming point, and flag whether the reported ZIP matches."""
    incoming = inputs.incoming(spark, data_dir).select("row_id", "zip", "point")
    nearest = geocoding.find_nearest_postal_area(
        incoming, inputs.postal_areas(spark, data_dir)
    ).dropna(subset="nearest_zip")
    zip_agrees = nearest["zip"].eqNullSafe(nearest["nearest_zip"]).alias("zip_agrees")
    return nearest.select(
        "row_id", "nearest_zip", "town", "state_code", "distance_m", zip_agrees
    )


def master_coordinate_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose corrections for master rows whose coordinates are missing or inconsistent with their matches."""
    return geocoding.propose_coordinates(
        inputs.incoming(spark, data_dir), inputs.candidates(spark, data_dir)
    )


def dense_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense customer clusters, such as malls, where one delivery stop serves many customers."""
    return sites.find_dense_sites(inputs.master(spark, data_dir))
