"""Parsing, rounding and profiling of coordinate values."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from placeknit.functions.text import strip

MAX_DECIMALS = 15

# Accepted number formats. Spark's cast alone would also accept "1.5d" and hexadecimal notation.
_NUMBER_PATTERN = r"(?i)\A[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?|nan|inf|infinity)\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def parse_double(text: Column) -> Column:
    """Parse a string as a double, including NaN and infinities. Return null if it is not a valid number."""
    stripped = strip(text)
    return F.when(
        stripped.rlike(_NUMBER_PATTERN),
        F.coalesce(stripped.try_cast("double"), F.lit(float("nan"))),
    )


def _dekker_split(value: Column | float) -> tuple[Column | float, Column | float]:
    """Split a double into high and low parts with few enough bits that their products are exact (Dekker, 1971)."""
    scaled = value * (2.0**27 + 1)
    high = scaled - (scaled - value)
    return high, value - high


def round_binary(value: Column, decimals: int | Column) -> Column:
    """Round the exact binary value of a double, ties to even, and normalize negative zero to zero.

    ``round`` and ``bround`` use the decimal representation, so they treat 2.675 as a tie although that
    double is slightly smaller, and would put such coordinates in the wrong cell. Scaling is ambiguous only
    when the result is exactly halfway between integers; the sign of its rounding error then breaks the tie.
    """
    scale = (
        10.0 ** decimals if isinstance(decimals, int) else F.pow(F.lit(10.0), decimals)
    )
    scaled = value * scale
    nearest = F.rint(scaled)
    (high, low), (scale_high, scale_low) = _dekker_split(value), _dekker_split(scale)
    error = (
        high * scale_high
        - scaled
        + high * scale_low
        + low * scale_high
        + low * scale_low
    )
    return (
        F.when(F.abs(scaled) >= 2.0**53, value)
        .when(
            F.abs(scaled - nearest) == 0.5,
            F.rint(scaled + F.signum(error) * 0.5) / scale,
        )
        .otherwise(nearest / scale)
    ) + 0.0


def native_decimal_places(value: Column) -> Column:
    """Compute :func:`decimal_places` in the JVM for values that format as short, plain decimals; null otherwise."""
    text = value.cast("string")
    return F.when(
        (F.length(text) < 16) & text.rlike(r"\.[0-9]+\z"),
        F.length(text) - F.instr(text, "."),
    )


@F.arrow_udf(IntegerType())
def decimal_places(values: pa.Array) -> pa.Array:
    """Count the characters after the decimal point in the shortest round-trip representation of each double.

    That form uses plain notation from 0.0001 to below 1e16, with at least one decimal. Outside this range it
    looks like ``1.5e-05``, where the exponent is counted too, or ``1e-05``, which has no decimal point. Java 17
    switches to scientific notation at different bounds and sometimes prints an extra digit.
    """
    places = [
        None if value is None else len(repr(value).partition(".")[2])
        for value in values.to_pylist()
    ]
    return pa.array(places, pa.int32())
