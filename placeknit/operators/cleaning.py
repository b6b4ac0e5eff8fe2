"""Normalize location tables to the standard schema used for matching."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from placeknit.functions.geo import point
from placeknit.functions.numbers import (
    MAX_DECIMALS,
    finite_or_null,
    parse_double,
    round_binary,
)
from placeknit.functions.text import clean_address, clean_name, clean_zip, match_key
from placeknit.operators.lineage import optimizer_barrier
from placeknit.roles import LocationColumns, column

DEFAULT_DECIMALS = 3
GEO_CELL_COLUMNS = ("zip", "lat", "lon")
MATCH_FIELDS = (*GEO_CELL_COLUMNS, "name", "match_key")


def clean_locations(
    df: DataFrame,
    columns: LocationColumns,
    passthrough_cols: Sequence[str | Column] = (),
    decimals: int | Column = DEFAULT_DECIMALS,
) -> DataFrame:
    """Return ``passthrough_cols`` followed by the standard columns. Spark prunes any that are unused.

    ``zip``, ``name``, ``address``
        The cleaned text fields.
    ``match_key``
        Name and address concatenated.
    ``exact_lat``, ``exact_lon``
        The unrounded coordinates. A missing or non-finite value is null; if either value is
        unparseable, the pair is considered unreliable and both are null.
    ``lat``, ``lon``
        The coordinates rounded to ``decimals``. With ``zip`` they form the geo cell.
    ``point``
        The unrounded pair, if it is a valid geographic location.
    """
    if isinstance(decimals, int) and not 0 <= decimals <= MAX_DECIMALS:
        raise ValueError(
            f"coordinates can be rounded to 0 to {MAX_DECIMALS} decimals, not to {decimals}"
        )
    (lat, lat_malformed), (lon, lon_malformed) = _coordinate(
        df, columns.lat
    ), _coordinate(df, columns.lon)
    parsed = df.select(
        *passthrough_cols,
        clean_zip(_cast_to_string(df, columns.zip, whole_numbers=True)).alias("zip"),
        clean_name(_cast_to_string(df, columns.name)).alias("name"),
        clean_address(_cast_to_string(df, columns.address)).alias("address"),
        optimizer_barrier(lat).alias("exact_lat"),
        optimizer_barrier(lon).alias("exact_lon"),
        (lat_malformed | lon_malformed).alias("_unreadable"),
    )
    exact_cols = {
        name: F.when(~F.col("_unreadable"), finite_or_null(F.col(name)) + 0.0)
        for name in ("exact_lat", "exact_lon")
    }
    derived_cols = {
        "match_key": match_key(F.col("name"), F.col("address")),
        **geo_cell(decimals),
        "point": point(F.col("exact_lat"), F.col("exact_lon")),
    }
    return parsed.withColumns(exact_cols).drop("_unreadable").withColumns(derived_cols)


def geo_cell(decimals: int | Column) -> dict[str, Column]:
    """Return ``lat`` and ``lon`` expressions for a cleaned table, rounded to the given precision."""
    return {
        axis: round_binary(F.col(f"exact_{axis}"), decimals) for axis in ("lat", "lon")
    }


def replace_cleaned_field(locations: DataFrame, field: str, value: Column) -> DataFrame:
    """Replace the cleaned ``name`` or ``address`` and recompute ``match_key``."""
    return locations.withColumn(field, value).withColumn(
        "match_key", match_key(F.col("name"), F.col("address"))
    )


def _is_numeric(df: DataFrame, col_name: str | None) -> bool:
    return col_name is not None and isinstance(
        df.schema[col_name].dataType, NumericType
    )


def _cast_to_string(
    df: DataFrame, col_name: str | None, whole_numbers: bool = False
) -> Column:
    """Cast a column to string. ``whole_numbers`` prevents a ZIP stored as 2134.0 from gaining a digit."""
    value = column(col_name) if col_name else F.lit(None)
    if _is_numeric(df, col_name):
        value = (
            value.try_cast("bigint")
            if whole_numbers
            else F.when(~F.isnan(value), value)
        )
    return value.cast("string")


def _coordinate(df: DataFrame, col_name: str | None) -> tuple[Column, Column]:
    """Return a column parsed as a double, and a flag for non-null values that fail to parse."""
    if _is_numeric(df, col_name):
        return column(col_name).cast("double"), F.lit(False)
    text = _cast_to_string(df, col_name)
    number = parse_double(text)
    return number, text.isNotNull() & number.isNull()
