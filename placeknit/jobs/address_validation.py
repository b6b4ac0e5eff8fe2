"""Validate reported addresses against the ZIP directory and quarantine invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeknit.operators.cleaning import clean_locations
from placeknit.operators.geocoding import ADDRESS_CHECKS, check_addresses
from placeknit.operators.lineage import checkpoint
from placeknit.roles import INCOMING_COLUMNS
from placeknit.sources.stored import overwrite_table


def validate_addresses(
    incoming: DataFrame, postal_areas: DataFrame, quarantine_path: str
) -> DataFrame:
    """Return the check results for every row, and quarantine invalid rows with their raw values and ``failed_checks``."""
    checked = check_addresses(
        clean_locations(incoming, INCOMING_COLUMNS, ["*"]), postal_areas
    )
    checked = checkpoint(
        checked.select(*incoming.columns, *ADDRESS_CHECKS, "failed_checks", "is_valid")
    )
    overwrite_table(
        checked.filter(~F.col("is_valid")).select(*incoming.columns, "failed_checks"),
        quarantine_path,
    )
    return checked.select("row_id", *ADDRESS_CHECKS, "is_valid")
