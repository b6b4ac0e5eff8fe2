"""Partition indivisible groups into size-balanced shards using the Karmarkar-Karp largest differencing method.

Groups are assigned in a few tiers, largest first. Each tier is hashed into buckets of bounded size. Each task
partitions one bucket together with that bucket's share of the current imbalance, so the buckets jointly correct
it. Some small groups are reserved to correct the remaining imbalance. Only shard totals are collected to the driver.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from heapq import heapify, heappop, heapreplace
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeknit.llm.documents import text_digest, sanitized_text
from placeknit.operators.joins import look_up
from placeknit.operators.lineage import scratch_table, stores_result
from placeknit.operators.ranking import with_row_number
from placeknit.operators.totals import total

BUCKET_GROUPS_PER_SHARD = 512
# A group is heavy if fewer than this many groups of its size would fill one shard's share of a bucket.
_LIGHT_GROUPS_PER_SHARD = 4
_BUCKETS_PER_RESERVE = 32


def build_shard_manifest(docs: DataFrame, shards: int) -> DataFrame:
    """Return each row's assignment: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and 0-based ``slot`` in the shard.

    The size is the text's UTF-8 byte length plus 1, treating null as empty. Identical texts share a shard even if
    together they exceed its target size; the other shards then split the rest evenly. Slots are ordered by id, nulls
    first. Rows with a null or duplicate id get slots like any other. Texts are never shuffled, regardless of length.
    Other columns are ignored, and empty input gives an empty result.
    """
    checksum = F.crc32(sanitized_text().cast("binary")).alias("text_crc32")
    rows = scratch_table(docs.select("doc_id", *_group_and_size(), checksum))
    assigned = scratch_table(
        look_up(rows, balance_groups(rows, shards).drop("size"), ["group"])
    )
    numbered = with_row_number(
        assigned, ["shard", "doc_id", "group", F.spark_partition_id()], "position"
    )
    shard_starts = numbered.groupBy("shard").agg(F.min("position").alias("first"))
    slot = (F.col("position") - F.col("first")).alias("slot")
    return numbered.join(F.broadcast(shard_starts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", slot
    )


def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Write each row as a ``document`` struct to ``path/shard=N``, sharded as in :func:`build_shard_manifest`.

    A large shard is written by multiple tasks as multiple files.
    """
    assignments = balance_groups(docs.select(*_group_and_size()), shards).drop("size")
    assigned = look_up(
        docs.select(_group_and_size()[0], F.struct("*").alias("document")),
        assignments,
        ["group"],
    )
    assigned.drop("group").hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)


@stores_result
def balance_groups(rows: DataFrame, shards: int) -> DataFrame:
    """Return ``group``, total ``size`` and ``shard`` for rows with a ``group`` and a non-negative integer ``size``.

    The result depends only on the groups, not on row order or partitioning.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    groups = scratch_table(
        rows.groupBy("group").agg(total("size").cast("long").alias("size"))
    )
    assignments = [groups.limit(0).withColumn("shard", F.lit(None).cast("int"))]
    loads = [0] * shards
    for tier in _split_into_tiers(groups, shards):
        assign = partial(
            _assign_bucket_to_shards, tuple(loads), tier.agg(total("size")).first()[0]
        )
        assignments.append(
            scratch_table(
                tier.groupBy("bucket").applyInArrow(
                    lambda rows: assign(rows), assignments[0].schema
                )
            )
        )
        for shard, size in assignments[-1].groupBy("shard").sum("size").collect():
            loads[shard] += size
    return reduce(DataFrame.union, assignments)


def largest_differencing(sizes: Sequence[int], loads: Sequence[float]) -> list[int]:
    """Return the shard assigned to each item, given the shards' existing ``loads``.

    Each item starts as its own partial partition, and the loads form one more. The two partitions with the largest
    spread are merged, pairing the largest subset of one with the smallest of the other, until one partition remains.
    A partition lists its non-empty subsets as ``(sum, member)``, in descending order of sum.
    """
    shards = len(loads)

    def make_heap_entry(
        subsets: list[tuple[float, int]],
    ) -> tuple[float, int, list[tuple[float, int]]]:
        subsets.sort(key=itemgetter(0), reverse=True)
        min_sum = subsets[-1][0] if len(subsets) == shards else 0
        return min_sum - subsets[0][0], subsets[0][1], subsets

    # Members below ``shards`` are shard ids. A subset's root is its lowest member, which is ultimately its shard.
    heap = [
        make_heap_entry([(size, member)]) for member, size in enumerate(sizes, shards)
    ]
    heap.append(make_heap_entry([(load, shard) for shard, load in enumerate(loads)]))
    heapify(heap)
    parents = list(range(shards + len(sizes)))
    while len(heap) > 1:
        first, second = heappop(heap)[2], heap[0][2]
        subsets = first[: shards - len(second)] + second[: shards - len(first)]
        for (a_sum, a), (b_sum, b) in zip(
            first[shards - len(second) :], reversed(second)
        ):
            parents[max(a, b)] = min(a, b)
            subsets.append((a_sum + b_sum, min(a, b)))
        heapreplace(heap, make_heap_entry(subsets))
    for member, parent in enumerate(parents):
        parents[member] = parents[parent]
    return parents[shards:]


def _group_and_size() -> tuple[Column, Column]:
    return text_digest(sanitized_text()).alias("group"), (
        F.octet_length(sanitized_text()).cast("long") + 1
    ).alias("size")


def _split_into_tiers(
    groups: DataFrame, shards: int, depth: int = 0
) -> Iterator[DataFrame]:
    """Yield each tier's groups with their ``bucket``. The few heavy and reserved groups are split recursively."""
    n_groups, total_size = groups.agg(F.count("*"), total("size")).first()
    n_buckets = math.ceil(n_groups / (BUCKET_GROUPS_PER_SHARD * shards))
    if n_buckets == 1:
        yield groups.withColumn("bucket", F.lit(0))
    elif n_buckets:
        is_heavy = F.col("size") > total_size / (
            n_buckets * shards * _LIGHT_GROUPS_PER_SHARD
        )
        light_groups = groups.filter(~is_heavy).withColumn(
            "bucket", F.pmod(F.xxhash64("group", F.lit(depth)), F.lit(n_buckets))
        )
        is_reserved = F.col("bucket") < n_buckets / _BUCKETS_PER_RESERVE
        yield from _split_into_tiers(groups.filter(is_heavy), shards, depth + 1)
        yield light_groups.filter(~is_reserved)
        yield from _split_into_tiers(
            light_groups.filter(is_reserved), shards, depth + 1
        )


def _assign_bucket_to_shards(
    loads: Sequence[int], tier_size: int, bucket: pa.Table
) -> pa.Table:
    groups = bucket.select(["group", "size"]).sort_by("group")
    sizes = groups["size"].to_pylist()
    tier_fraction = sum(sizes) / max(tier_size, 1)
    min_load = min(loads)
    shard_ids = largest_differencing(
        sizes, [(load - min_load) * tier_fraction for load in loads]
    )
    return groups.append_column("shard", pa.array(shard_ids, pa.int32()))
