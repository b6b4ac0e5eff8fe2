"""Shared helpers for the corpus operators: text sanitization, hashing and deduplication."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeknit.operators.joins import look_up

# By default, Spark sends 10,000 rows per batch to Python and keeps shuffle files until garbage collection.
_LOW_FOOTPRINT_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**21),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@contextmanager
def frugal_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily use small Arrow batches and clean up shuffle files after each query.

    Settings already configured on the session are not overridden.
    """
    unset_keys = [
        key for key in _LOW_FOOTPRINT_CONF if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _LOW_FOOTPRINT_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count so Spark does not coalesce by byte size, a poor proxy for compute cost."""
    return df.repartition(get_shuffle_partitions(df), *keys)


def sanitized_text(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.coalesce(
        F.make_valid_utf8(F.col(col_name).cast("string")), F.lit("")
    ).alias(col_name)


def text_digest(text: Column) -> Column:
    """Return a 16-byte digest to shuffle in place of the full text."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for each element of an array."""
    return F.transform(F.array(value), body)[0]


def window_hashes(words: Column, width: int) -> Column:
    """Return a 64-bit hash of each sliding window of ``width`` words, in order. Shorter input gives an empty array.

    Each pass hashes two windows into one up to twice as wide, which is much cheaper than slicing out every window.
    """

    def merge_windows(windows: Column, step: int) -> Column:
        return let(
            windows,
            lambda arr: F.transform(
                arr, lambda window, i: F.xxhash64(window, F.get(arr, i + step))
            ),
        )

    steps = [
        min(2**power, width - 2**power)
        for power in range(max(width - 1, 1).bit_length())
    ]
    hashes = reduce(merge_windows, steps, words)
    return let(
        hashes,
        lambda arr: F.slice(arr, 1, F.greatest(F.size(arr) - width + 1, F.lit(0))),
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last. Rows with a null id are dropped.

    If the ids are already unique, only the id column is shuffled.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return valid_docs
    packed = valid_docs.select("doc_id", "text", F.struct("*").alias("row"))
    last_row = F.max_by("row", F.struct("text", F.col("row").cast("string")))
    return packed.groupBy("doc_id").agg(last_row.alias("row")).select("row.*")


def select_unique_id_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and non-null ``text``, deduplicated with :func:`deduplicate_by_id`."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), sanitized_text())
    )


def with_canonical_id(df: DataFrame) -> DataFrame:
    """Replace ``fingerprint`` with its group's lowest ``doc_id`` (``first_copy``) and row count (``n_copies``)."""
    groups = df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_copy"), F.count("*").alias("n_copies")
    )
    joined = look_up(df, groups.filter(F.col("n_copies") > 1), ["fingerprint"], "left")
    filled_cols = {
        "first_copy": F.coalesce("first_copy", "doc_id"),
        "n_copies": F.coalesce("n_copies", F.lit(1)),
    }
    return joined.withColumns(filled_cols).drop("fingerprint")


def exclude_keys(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``key`` against the single column of ``excluded_keys``, preserving all columns."""
    packed = docs.select(key.alias("key"), F.struct("*").alias("row"))
    return look_up(
        packed, excluded_keys.toDF("key").distinct(), ["key"], "left_anti"
    ).select("row.*")
