"""File stream sources, shared streaming utilities and base classes for streaming jobs."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from placeknit.operators.lineage import removing_scratch_tables
from placeknit.sources.loads import write_incremental_loads

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_NUM_SALT_BUCKETS = 256


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Read the Parquet files in ``path`` and its subdirectories as a stream."""
    options = {"maxFilesPerTrigger": max_files_per_trigger, "recursiveFileLookup": True}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def backfill(
    df: DataFrame, sequence_col: str, landing_path: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream to backfill a new job with historical rows.

    Rows missing from ``landing_path`` are written there in ranges of ``sequence_col``, then read in
    approximately ``num_batches`` micro-batches.
    """
    num_files = sum(
        len(load_df.inputFiles())
        for load_df in write_incremental_loads(
            df, sequence_col, num_batches, landing_path
        ).values()
    )
    return read_parquet_stream(
        df.sparkSession,
        landing_path,
        df.schema,
        max(1, math.ceil(num_files / num_batches)),
    )


def deduplicate_stream(stream_df: DataFrame, key_col: str) -> DataFrame:
    """Deduplicate a stream on ``key_col``, regardless of how late duplicates arrive.

    There is no watermark, so the state grows by one entry per key and stage. The first stage is
    salted so that a hot key does not send all of its duplicates to one task.
    """
    salted_df = stream_df.withColumn(
        "_salt", F.spark_partition_id() % _NUM_SALT_BUCKETS
    ).dropDuplicates([key_col, "_salt"])
    return salted_df.drop("_salt").dropDuplicates([key_col])


@contextmanager
def _default_shuffle_partitions(spark: SparkSession) -> Iterator[None]:
    """Stand in for ``spark.sql.shuffle.partitions`` where it is unset, while a stream copies its settings.

    A stream keeps that many state stores for good, and adaptive execution cannot correct the number.
    """
    is_unset = spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None
    if is_unset:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)


class StreamingJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under one directory."""

    def __init__(self, folder: str):
        self.folder = folder

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and return a writer configured with its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint.

        ``every`` is a trigger interval such as ``"1 minute"``. If omitted, the query processes all
        available input and stops.
        """
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _default_shuffle_partitions(stream_df.sparkSession):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()


class MicroBatchJob(StreamingJob):
    """Base class for jobs that run batch operators on each micro-batch.

    On restart, Spark replays the interrupted batch with the same batch ID. ``process`` writes only to
    tables whose writes are idempotent per batch ID, which gives exactly-once results.
    """

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write its output."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(
            removing_scratch_tables()(self.process)
        )
