"""Backfills: each query replays a stored table through a streaming job and returns the job's persisted output.

The job's tables, checkpoint and landing directory are written under ``output``, or by default in a new subdirectory
of the session's shared directory. The next run picks up newly landed files and rows added to the table.
"""

from pyspark.sql import DataFrame, SparkSession

from placeknit.plans import inputs
from placeknit.sources.folders import make_work_path
from placeknit.sources.tables import read_table
from placeknit.streaming.ingest import FeedIngest, MasterIndexStream, ResendDeduplicator
from placeknit.streaming.linkage import MatchRateStream, MatchStream, PendingMatchStream
from placeknit.streaming.runner import StreamingJob, backfill


def stream_match_locations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Link locations to the master incrementally as their files arrive."""
    job = MatchStream(
        inputs.candidates(spark, data_dir), output or make_work_path(spark, "stream")
    )
    return job.catch_up(_replay_as_stream(spark, data_dir, "incoming_locations", job))


def stream_match_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each source system's daily match rate, updating it for late-arriving rows."""
    job = MatchRateStream(
        inputs.candidates(spark, data_dir), output or make_work_path(spark, "stream")
    )
    return job.catch_up(_replay_as_stream(spark, data_dir, "incoming_locations", job))


def stream_pending_matches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match unmatched locations against customer records inserted or updated within the following week."""
    job = PendingMatchStream(
        inputs.candidates(spark, data_dir), output or make_work_path(spark, "stream")
    )
    streams = (
        _replay_as_stream(spark, data_dir, table, job)
        for table in ("incoming_locations", "master_changes")
    )
    return job.catch_up(job.combine(*streams))


def stream_drop_resends(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate incoming locations by dropping records that source systems redeliver."""
    job = ResendDeduplicator(spark, output or make_work_path(spark, "stream"))
    return job.catch_up(_replay_as_stream(spark, data_dir, "incoming_locations", job))


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw feed records into one location table, quarantine invalid ones and report the outcomes."""
    job = FeedIngest(
        read_table(spark, data_dir, "feeds"), output or make_work_path(spark, "stream")
    )
    return job.catch_up(_replay_as_stream(spark, data_dir, "feed_records", job))


def stream_master_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a cleaned, ready-to-match copy of the master from its change stream."""
    job = MasterIndexStream(
        read_table(spark, data_dir, "master_locations"),
        output or make_work_path(spark, "stream"),
    )
    return job.catch_up(_replay_as_stream(spark, data_dir, "master_changes", job))


def _replay_as_stream(
    spark: SparkSession, data_dir: str, table_name: str, job: StreamingJob
) -> DataFrame:
    """Replay a table as a stream, ordered by its first column (the arrival sequence number)."""
    table = read_table(spark, data_dir, table_name)
    return backfill(table, table.columns[0], f"{job.folder}/landing/{table_name}")
