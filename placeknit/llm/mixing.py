"""Mix sources to target weights by sampling a Poisson-distributed number of copies of each document."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeknit.llm.documents import repartition_by_keys
from placeknit.operators.joins import LookupTable
from placeknit.operators.lineage import scratch_table

# Documents with more copies than this are replicated across several tasks, in chunks of this size.
COPIES_PER_TASK = 1_000
# Truncate at this many standard deviations, padded for small means. The tail mass is below the resolution of a draw.
_TAIL_WIDTH = 9


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the shuffled mixture as ``document`` (the input row as a struct), ``copy`` number and ``shuffle_key``.

    In expectation, the mixture is ``epochs`` times the corpus size and each ``source`` has the share given by
    :func:`compute_sampling_rates`. A row's copy count is the inverse Poisson CDF of a hash of ``seed`` and its
    ``doc_id``, or its text if the id is null. The result is therefore deterministic across partitionings and
    retries, a higher rate only adds copies, and rows with duplicate ids get the same random draw.

    Texts are copied unchanged at any length; null and empty texts count as one byte. Other columns are nested in
    ``document`` to avoid name collisions, and empty input returns no rows.
    """
    cdf_lookup = LookupTable(
        _build_poisson_cdfs(
            compute_sampling_rates(docs, weights, temperature, epochs, size)
        ),
        ["source"],
    )
    with_cdf = cdf_lookup.attach(
        docs.select(
            _source_join_key(), _document_key(), F.struct("*").alias("document")
        )
    )

    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit("copies"), F.lit(seed), "identity"), 11)
        / 2.0**53
    )
    n_copies = F.col("fewest") + F.size(
        F.filter("cumulative", lambda prob: prob <= F.col("draw"))
    )
    copy_counts = with_cdf.withColumn("draw", uniform_draw).select(
        "identity", "document", n_copies.alias("n_copies")
    )
    needs_repartition = not cdf_lookup.rows.filter(
        F.col("fewest") + F.size("cumulative") > COPIES_PER_TASK
    ).isEmpty()
    copies = _explode_copies(
        copy_counts.withColumn("content", F.xxhash64(F.col("document").cast("string"))),
        needs_repartition,
        seed,
    )
    # The partition id only breaks ties between identical rows, so that they too can be split across partitions.
    ordered = copies.withColumn("origin", F.spark_partition_id()).orderBy(
        "shuffle_key", "content", "origin"
    )
    return ordered.select("document", "copy", "shuffle_key")


def with_shuffle_keys(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Return ``doc_id``, ``text`` and a recomputed ``shuffle_key`` for each row of a mixture stored without its keys.

    Sorting by the key restores the order of :func:`mix_sources`, regardless of file read order.
    """
    needs_repartition = (
        not docs.groupBy("doc_id")
        .count()
        .filter(F.col("count") > COPIES_PER_TASK)
        .isEmpty()
    )
    copy_counts = docs.groupBy("doc_id", "text").agg(F.count("*").alias("n_copies"))
    return _explode_copies(
        copy_counts.select("*", _document_key()), needs_repartition, seed
    ).select("doc_id", "text", "shuffle_key")


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return each ``source`` with its ``size``, ``target_share`` of the mixture and required sampling ``rate``.

    ``size`` measures a document and defaults to its UTF-8 byte length plus 1. Without ``weights``, a source's weight
    is its size to the power of 1 / ``temperature``. With ``weights``, unlisted sources get zero weight. Shares are
    normalised over the sources with a positive size. Null is treated as its own source.
    """
    if not (
        temperature > 0
        and all(0 <= value < math.inf for value in (epochs, *(weights or {}).values()))
    ):
        raise ValueError(
            "the temperature must be positive, and epochs and weights finite and not negative"
        )
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1 if size is None else size
    source_sizes = docs.groupBy(F.col("source").cast("string").alias("source")).agg(
        F.sum(size).alias("size")
    )
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        cases = (
            F.when(F.col("source").eqNullSafe(source), float(value))
            for source, value in weights.items()
        )
        weight = F.coalesce(*cases, F.lit(0.0))
    weighted_sources = scratch_table(
        source_sizes.filter(F.col("size") > 0).withColumn("weight", weight)
    )
    total_size, total_weight = weighted_sources.agg(
        F.sum("size"), F.sum("weight")
    ).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * (epochs * float(total_size or 0)) / F.col("size")
    return weighted_sources.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def _document_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias(
        "identity"
    )


def _explode_copies(
    copy_counts: DataFrame, needs_repartition: bool, seed: int
) -> DataFrame:
    """Replicate each row ``n_copies`` times, adding a ``copy`` number and ``shuffle_key``."""
    chunk_starts = F.sequence(F.lit(0), F.col("n_copies") - 1, F.lit(COPIES_PER_TASK))
    chunks = copy_counts.filter(F.col("n_copies") > 0).withColumn(
        "first", F.explode(chunk_starts)
    )
    chunk_end = F.least(F.col("first") + COPIES_PER_TASK, "n_copies") - 1
    chunks = (
        repartition_by_keys(chunks, "identity", "first")
        if needs_repartition
        else chunks
    )
    copies = chunks.withColumn("copy", F.explode(F.sequence("first", chunk_end)))
    return copies.withColumn(
        "shuffle_key", F.xxhash64(F.lit("order"), F.lit(seed), "identity", "copy")
    )


def _source_join_key() -> Column:
    """Return the source as a null-safe join key."""
    return F.array(F.col("source").cast("string")).alias("source")


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build the Poisson CDF ``cumulative``, starting at count ``fewest``, for each source with a positive rate.

    Probability masses are computed from successive ratios and then normalised to avoid underflow at any rate.
    """
    rate, count = F.col("rate"), F.col("count")
    half_width = _TAIL_WIDTH * (F.sqrt(rate) + 2)
    min_count = F.greatest(F.floor(rate - half_width), F.lit(0))
    max_count = F.ceil(rate + half_width)
    counts = rates.filter(rate > 0).select(
        _source_join_key(),
        rate,
        F.explode(F.sequence(min_count, max_count)).alias("count"),
    )
    source_window = Window.partitionBy("source")
    running_window = source_window.orderBy(count)
    log_ratio = F.when(count > min_count, F.log(rate / count)).otherwise(0.0)
    masses = counts.withColumn("mass", F.exp(F.sum(log_ratio).over(running_window)))
    cdf = masses.withColumn(
        "chance", F.sum("mass").over(running_window) / F.sum("mass").over(source_window)
    )
    return cdf.groupBy("source").agg(
        F.min(count).alias("fewest"),
        F.sort_array(F.collect_list("chance")).alias("cumulative"),
    )
