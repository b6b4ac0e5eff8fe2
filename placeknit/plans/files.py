"""Queries on raw CSV feeds and CSV files.

Side outputs are written under ``output``, which defaults to a new subdirectory of the session's shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from placeknit.jobs.feed_intake import ingest_feeds
from placeknit.jobs.feed_linkage import link_feeds, report_invalid_feeds
from placeknit.operators.lineage import checkpoint
from placeknit.plans import inputs, linkage
from placeknit.sources import feeds
from placeknit.sources.csv_files import read_written_csv, write_csv
from placeknit.sources.folders import make_work_path
from placeknit.sources.stored import overwrite_table
from placeknit.sources.tables import read_table


def csv_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse each raw record using its feed's header, and quarantine malformed records."""
    feed_configs, records = _feeds(spark, data_dir)
    parsed = feeds.parse_records(records, feeds.validate_feeds(feed_configs)).dropna(
        subset="header"
    )
    parsed = checkpoint(
        parsed.select("record_id", "feed", "status", "field_values", "record_text")
    )
    quarantine_path = f"{output or make_work_path(spark, 'feeds')}/quarantine"
    overwrite_table(
        feeds.select_rejected_records(parsed, "status", "malformed"), quarantine_path
    )
    return parsed.drop("record_text")


def bind_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Map the records of all valid feeds to the common location schema, and report invalid feeds."""
    feed_configs, records = _feeds(spark, data_dir)
    validated_feeds = feeds.validate_feeds(feed_configs)
    report_invalid_feeds(
        validated_feeds, f"{output or make_work_path(spark, 'feeds')}/invalid_feeds"
    )
    return feeds.map_to_common_schema(feeds.parse_records(records, validated_feeds))


def feed_linkage_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Link all feeds to the master in one restartable run, using each feed's column roles and settings."""
    feed_configs, records = _feeds(spark, data_dir)
    return link_feeds(
        feed_configs,
        records,
        inputs.candidates(spark, data_dir),
        output or make_work_path(spark, "feeds"),
    )


def infer_feed_layouts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer each feed column's data type and location role from its values, and write the feeds as typed tables."""
    master = read_table(spark, data_dir, "master_locations")
    return ingest_feeds(
        *_feeds(spark, data_dir), master, output or make_work_path(spark, "feeds")
    )


def export_matches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the full linkage result as CSV and return the data read back from those files."""
    result = linkage.match_locations(spark, data_dir)
    path = f"{output or make_work_path(spark, 'export')}/matches"
    write_csv(result, path)
    return read_written_csv(spark, path, result.schema)


def _feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "feeds"), read_table(
        spark, data_dir, "feed_records"
    )
