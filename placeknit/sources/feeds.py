"""Parse raw CSV records from multiple feeds in one pass, using each feed's own header and column mapping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeknit.operators.cleaning import DEFAULT_DECIMALS
from placeknit.operators.joins import look_up
from placeknit.operators.lineage import create_scratch_folder
from placeknit.roles import LocationColumns
from placeknit.sources.csv_files import (
    is_well_formed,
    null_if_missing,
    split_fields,
    unquote,
)

# Maps the setting that names each role's source column to the column name in the common schema.
ROLES = {
    "zip_col": "postal_code",
    "name_col": "customer_desc",
    "address_col": "street_address",
    "lat_col": "latitude",
    "long_col": "longitude",
}
FEED_COLUMNS = LocationColumns(*ROLES.values(), row="record_id")
MAX_TOLERANCE = 10
# Each feed's table has its own schema and needs a separate write. This limits how many run in parallel.
MAX_CONCURRENT_WRITES = 16


def validate_feeds(feeds_df: DataFrame) -> DataFrame:
    """Add each feed's ``header`` as an array, its ``decimals``, and ``faults``, which lists its invalid settings."""
    tolerance = F.col("lat_long_tolerance")

    def has_invalid_mapping(role: str) -> Column:
        return F.col(role).isNotNull() & (
            F.size(F.filter("header", lambda name: name == F.col(role))) != 1
        )

    checks = [F.when(has_invalid_mapping(role), role) for role in ROLES]
    checks.append(F.when(~tolerance.between(0, MAX_TOLERANCE), "lat_long_tolerance"))
    return feeds_df.withColumn("header", F.split("header_line", ",")).withColumns(
        {
            "decimals": F.coalesce(tolerance.try_cast("int"), F.lit(DEFAULT_DECIMALS)),
            "keep_all": F.coalesce("keep_all", F.lit(False)),
            "faults": F.array_compact(F.array(*checks)),
        }
    )


def get_invalid_settings(validated_feeds_df: DataFrame) -> DataFrame:
    """Return one row per ``feed`` and invalid ``setting``, with the setting's ``value``."""
    setting_values = F.create_map(
        *(
            expr
            for name in (*ROLES, "lat_long_tolerance")
            for expr in (F.lit(name), F.col(name).cast("string"))
        )
    )
    invalid_df = validated_feeds_df.withColumn("setting", F.explode("faults"))
    return invalid_df.select(
        "feed",
        "setting",
        setting_values[F.col("setting")].alias("value"),
        "header_line",
    )


def parse_records(records_df: DataFrame, validated_feeds_df: DataFrame) -> DataFrame:
    """Join each record to its feed's settings and parse it, adding these columns:

    ``status``
        ``ok``, ``blank`` or ``malformed``; null if the feed is unknown.
    ``field_values``
        For an ``ok`` record, one value per header column, with null for missing values.
    ``outcome``
        The status, or ``invalid_feed`` if the feed is unknown or has invalid settings.
    """
    text = F.col("record_text")
    column_count = F.size("header")
    status = (
        F.when(F.col("header").isNull(), F.lit(None))
        .when(text.isNull() | text.rlike(r"\A[ \t]*+\z"), "blank")
        .when(~is_well_formed(text) | (F.size("_fields") > column_count), "malformed")
        .otherwise("ok")
    )
    unquoted = F.transform("header", lambda _, index: unquote(F.get("_fields", index)))
    is_valid_feed = F.array_size("faults") == 0
    return (
        look_up(records_df, validated_feeds_df, ["feed"], "left")
        .withColumn("_fields", split_fields(text))
        .withColumn("status", status)
        .withColumn(
            "field_values",
            F.when(F.col("status") == "ok", F.transform(unquoted, null_if_missing)),
        )
        .withColumn(
            "outcome", F.when(is_valid_feed, F.col("status")).otherwise("invalid_feed")
        )
        .drop("_fields")
    )


def map_to_common_schema(parsed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Map the ``ok`` records of valid feeds to the common schema. Unmapped columns go to ``other_values``."""
    mapped_names = F.array_compact(F.array(*ROLES))
    role_cols = (
        F.get(
            "field_values", F.array_position("header", F.col(role)).cast("int") - 1
        ).alias(name)
        for role, name in ROLES.items()
    )
    other_values = F.filter(
        "field_values",
        lambda _, index: ~F.array_contains(mapped_names, F.get("header", index)),
    )
    valid_df = parsed_df.filter(F.col("outcome") == "ok")
    return valid_df.select(
        "record_id",
        "feed",
        *role_cols,
        other_values.alias("other_values"),
        *passthrough_cols,
    )


def materialize_by_feed(df: DataFrame) -> DataFrame:
    """Materialize a scratch table partitioned by feed hash, so :func:`filter_by_feed` can use partition pruning."""
    hashed_df = df.withColumn("feed_hash", F.xxhash64("feed"))
    scratch_dir = create_scratch_folder(df)
    hashed_df.write.mode("append").partitionBy("feed_hash").parquet(scratch_dir.path)
    return df.sparkSession.read.schema(hashed_df.schema).parquet(scratch_dir.path)


def filter_by_feed(partitioned_df: DataFrame, feed: str) -> DataFrame:
    return partitioned_df.filter(
        (F.col("feed_hash") == F.xxhash64(F.lit(feed))) & (F.col("feed") == feed)
    )


def distinct_names(header: Sequence[str], reserved: Sequence[str]) -> list[str]:
    """Return the header's column names, prefixing ``feed_`` to resolve case-insensitive collisions."""
    used_names, names = {"", *reserved}, []
    for name in header:
        while name.lower() in used_names:
            name = f"feed_{name}"
        used_names.add(name.lower())
        names.append(name)
    return names


def select_rejected_records(
    parsed_df: DataFrame, reason_col: str, *reasons: str
) -> DataFrame:
    """Return the records whose ``reason_col`` value is one of ``reasons``, with their raw text."""
    rejected_df = parsed_df.filter(F.col(reason_col).isin(*reasons))
    return rejected_df.select(
        "record_id", "feed", F.col(reason_col).alias("reason"), "record_text"
    )
