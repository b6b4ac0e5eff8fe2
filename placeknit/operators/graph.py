"""Connected components of a graph with 64-bit node ids."""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeknit.functions.arrays import label_connected_components
from placeknit.operators.joins import look_up
from placeknit.operators.lineage import scratch_table

# Approximate number of edges contracted at once, regardless of partition size and Arrow batch size.
_EDGES_PER_CHUNK = 2**18


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node in a two-column edge list.

    A component's id is an arbitrary one of its nodes. In each iteration, every task contracts its
    edges to star graphs. A node that belongs to several stars connects their roots, and these
    connections are the next iteration's edges. Roots are chosen at random, so even a long chain shrinks
    by a constant fraction per iteration, and a hub node costs one edge per task regardless of its degree.
    """
    edges, label_mappings = edges.toDF("a", "b"), []
    for seed in count():
        # Sort for determinism: a retried task must produce the same chunks and the same stars.
        stars = edges.sortWithinPartitions("a", "b").mapInArrow(
            partial(_contract_to_stars, seed), "node bigint, root bigint"
        )
        # A node has at most one root per chunk, so these sets stay small.
        roots = scratch_table(
            stars.groupBy("node").agg(F.collect_set("root").alias("roots"))
        )
        label_mappings.append(
            roots.select("node", F.array_min("roots").alias("component"))
        )
        shared_nodes = roots.filter(F.size("roots") > 1)
        if shared_nodes.isEmpty():
            return reduce(_merge_component_labels, reversed(label_mappings))
        edges = shared_nodes.select(F.array_min("roots").alias("a"), "roots").select(
            "a", F.explode("roots").alias("b")
        )
        edges = edges.hint("rebalance", "a")


def with_component(rows: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's node. An isolated node forms its own component."""
    components = connected_components(edges).withColumnRenamed("node", node_col)
    return look_up(rows, components, [node_col], "left").withColumn(
        "component", F.coalesce("component", node_col)
    )


def _merge_component_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    merged = look_up(
        earlier, later.toDF("component", "merged_into"), ["component"], "left"
    )
    return merged.select(
        "node", F.coalesce("merged_into", "component").alias("component")
    )


def _contract_to_stars(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hash_multiplier = np.random.default_rng(seed).integers(2**63) | 1
    for chunk in _chunk_batches(batches):
        ids = np.concatenate(
            [col.to_numpy() for col in pa.Table.from_batches(chunk).columns]
        )
        _, first_indices, endpoints = np.unique(
            ids * hash_multiplier, return_index=True, return_inverse=True
        )
        root_indices = label_connected_components(
            *np.split(endpoints, 2), len(first_indices)
        )
        yield pa.record_batch(
            {"node": ids[first_indices], "root": ids[first_indices][root_indices]}
        )


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_rows := n_rows + len(batch)) >= _EDGES_PER_CHUNK:
            yield buffer
            buffer, n_rows = [], 0
    if n_rows:
        yield buffer
