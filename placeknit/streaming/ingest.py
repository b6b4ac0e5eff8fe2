"""Streaming ingestion of location reports, raw feed records and master data changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from placeknit.operators.cleaning import clean_locations
from placeknit.operators.history import build_initial_state
from placeknit.operators.lineage import checkpoint
from placeknit.roles import MASTER_COLUMNS
from placeknit.sources.feeds import (
    ROLES,
    map_to_common_schema,
    validate_feeds,
    parse_records,
    select_rejected_records,
)
from placeknit.sources.folders import Folder
from placeknit.sources.loads import fingerprint
from placeknit.sources.stored import BatchTable, KeyedTable
from placeknit.sources.tables import SCHEMAS
from placeknit.streaming.runner import MicroBatchJob, StreamingJob, deduplicate_stream

_ROLE_COLUMNS = ", ".join(f"{name} string" for name in ROLES.values())
_LOCATIONS_SCHEMA = (
    f"record_id bigint, feed string, {_ROLE_COLUMNS}, other_values array<string>"
)
_QUARANTINE_SCHEMA = "record_id bigint, feed string, reason string, record_text string"
_LEDGER_SCHEMA = "feed string, outcome string, n_records bigint, last_record_id bigint"


class ResendDeduplicator(StreamingJob):
    """Deduplicates reports on all columns except ``row_id``, with no limit on the time between duplicates."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(job_dir)
        self._spark = spark
        self._reports = f"{job_dir}/reports"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Keep only a hash of each report in state. JSON distinguishes null from empty, but drops microseconds.
        report = F.struct(
            *stream_df.drop("row_id", "observed_at").columns,
            F.unix_micros("observed_at"),
        )
        hashed_df = stream_df.withColumn(
            "digest", F.unhex(F.sha2(F.to_json(report), 256))
        )
        deduplicated_df = deduplicate_stream(hashed_df, "digest").drop("digest")
        return deduplicated_df.writeStream.format("parquet").option(
            "path", self._reports
        )

    def result(self) -> DataFrame:
        return self._spark.read.schema(SCHEMAS["incoming_locations"]).parquet(
            self._reports
        )


class FeedIngest(MicroBatchJob):
    """Parses raw feed records into ``locations``, routes invalid ones to ``quarantine``, and keeps audit counts."""

    def __init__(self, feeds: DataFrame, job_dir: str):
        super().__init__(job_dir)
        spark = feeds.sparkSession
        self._feeds = validate_feeds(feeds)
        self.locations = BatchTable(spark, f"{job_dir}/locations", _LOCATIONS_SCHEMA)
        self.quarantine = BatchTable(spark, f"{job_dir}/quarantine", _QUARANTINE_SCHEMA)
        self._ledger = BatchTable(spark, f"{job_dir}/ledger", _LEDGER_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = checkpoint(parse_records(batch_df, self._feeds))
        self.locations.append(batch_id, map_to_common_schema(parsed_df))
        self.quarantine.append(
            batch_id,
            select_rejected_records(parsed_df, "outcome", "malformed", "invalid_feed"),
        )
        self._ledger.append(
            batch_id, _aggregate_ledger(parsed_df, F.count("*"), F.max("record_id"))
        )

    def result(self) -> DataFrame:
        """Return the record count and highest record ID per feed and outcome."""
        return _aggregate_ledger(
            self._ledger.read(), F.sum("n_records"), F.max("last_record_id")
        )


class MasterIndexStream(MicroBatchJob):
    """Maintains a cleaned, ready-to-match copy of the master table from its change stream.

    Deleted customers are kept as inactive rows (tombstones), so a late-arriving older change cannot restore them.
    """

    _FIELDS = ("zip", "name", "match_key", "lat", "lon")

    def __init__(self, master: DataFrame, job_dir: str):
        super().__init__(job_dir)
        Folder(master.sparkSession, f"{job_dir}/index").reserve_for(fingerprint(master))
        self._index = KeyedTable(
            master.sparkSession, f"{job_dir}/index", ["customer_id"]
        )
        self._index.upsert("start", self._entries(build_initial_state(master)))

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return super().writer(deduplicate_stream(stream_df, "change_id"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Streaming state only advances when the batch is consumed, so materialize it even if already committed.
        changes_df = checkpoint(batch_df)
        self._index.upsert(
            f"batch_{batch_id}", self._latest(self._entries(changes_df)), self._latest
        )

    def result(self) -> DataFrame:
        return self._index.read().select(
            "customer_id", "is_active", *self._FIELDS, "n_changes"
        )

    def _entries(self, changes_df: DataFrame) -> DataFrame:
        is_active = ~F.col("is_deleted")
        cleaned_df = clean_locations(
            changes_df,
            MASTER_COLUMNS,
            ["customer_id", "changed_at", "change_id", "is_deleted"],
        )
        return cleaned_df.select(
            "customer_id",
            "changed_at",
            "change_id",
            is_active.alias("is_active"),
            *(F.when(is_active, F.col(name)).alias(name) for name in self._FIELDS),
            F.col("change_id").isNotNull().cast("bigint").alias("n_changes"),
        )

    def _latest(self, entries_df: DataFrame) -> DataFrame:
        latest = F.max(
            F.struct("changed_at", "change_id", "is_active", *self._FIELDS)
        ).alias("latest")
        merged_df = entries_df.groupBy("customer_id").agg(
            latest, F.sum("n_changes").alias("n_changes")
        )
        return merged_df.select("customer_id", "latest.*", "n_changes")


def _aggregate_ledger(
    df: DataFrame, n_records: Column, last_record_id: Column
) -> DataFrame:
    return df.groupBy("feed", "outcome").agg(
        n_records.alias("n_records"), last_record_id.alias("last_record_id")
    )
