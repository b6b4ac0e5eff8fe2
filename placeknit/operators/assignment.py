"""One-to-one record linkage: each customer matches at most one row per source system.

A ``seat`` is a (source system, customer) pair that can be assigned one row. Row-to-seat links are never
materialized. Instead, rows and seats are grouped by source system and spelling, and only the groups are linked.
Each link has a priority ``level`` made up of its tier and score.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from functools import reduce
from heapq import heapify, heappop, heappush
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeknit.operators.cascade import STANDARD_TIERS
from placeknit.operators.graph import connected_components
from placeknit.operators.joins import LookupTable, look_up
from placeknit.operators.lineage import scratch_table
from placeknit.operators.ranking import first_per_key, top_per_key, with_rank
from placeknit.operators.similarity_join import tier_number
from placeknit.operators.spellings import (
    get_customer_spellings,
    find_similar_spellings,
    spellings,
)

_OUTPUT_COLUMNS = ("row_id", "source_system", "customer_id", "tier", "shortfall")
_OUTPUT_BATCH_ROWS = 10_000


class _AssignmentGraph(NamedTuple):
    rows: DataFrame
    """Unassigned rows: ``row_group`` and ``row_id``, one record per row and tier."""
    seats: DataFrame
    """Unassigned seats: ``seat_group``, ``seat`` and ``master_row``, one record per seat and spelling."""
    links: DataFrame
    """Links between groups: ``row_group``, ``seat_group`` and ``level`` (lower is better)."""


def match_one_to_one(
    incoming: DataFrame, candidates: DataFrame, links_per_task: int = 200_000
) -> DataFrame:
    """Match greedily, best link first, accepting a link only if its row and seat are both unassigned.

    Connected components are independent. A component with at most ``links_per_task`` rows, seats and group
    links is solved in a single task. For larger ones, guaranteed pairs are assigned in bulk by rank until the
    remaining graph splits into small components.
    """
    graph, assignments = _build_assignment_graph(incoming, candidates), []
    while True:
        entries = _union_by_component(graph)
        sizes = entries.groupBy("component").count()
        oversized = LookupTable(
            sizes.filter(F.col("count") > links_per_task).drop("count"), ["component"]
        )
        assignments.append(
            _assign_in_partitions(oversized.attach(entries, "left_anti"))
        )
        if oversized.rows.isEmpty():
            break
        remaining = oversized.attach(entries, "left_semi")
        graph = _AssignmentGraph(
            *(
                remaining.filter(F.col("kind") == k).select(*t.columns)
                for k, t in enumerate(graph)
            )
        )
        guaranteed_pairs = scratch_table(_certain_pairs(graph))
        assignments.append(guaranteed_pairs.select("row_id", "seat.*", "level.*"))
        graph = _remove_assigned(graph, guaranteed_pairs)

    label = F.element_at(
        F.lit([tier.label for tier in STANDARD_TIERS]), F.col("tier").cast("int")
    )
    return reduce(DataFrame.union, assignments).select(
        "row_id",
        "source_system",
        "customer_id",
        (-F.col("shortfall")).alias("match_score"),
        label.alias("match_type"),
    )


def _build_assignment_graph(
    incoming: DataFrame, candidates: DataFrame
) -> _AssignmentGraph:
    def group_id(spelling_col: str, name: str) -> Column:
        group_key = F.struct(
            F.lit(name), "source_system", F.col(spelling_col).alias("spelling")
        )
        return F.unhex(F.substring(F.sha2(F.to_json(group_key), 256), 1, 32)).alias(
            name
        )

    row_spellings = scratch_table(spellings(incoming, "row_id", "source_system"))
    customers = scratch_table(get_customer_spellings(candidates))
    pairs = find_similar_spellings(
        row_spellings.drop("row_id").distinct(), customers.select("spelling").distinct()
    )
    pairs = scratch_table(pairs)
    matched_keys = pairs.select(
        "source_system", F.col("other_spelling").alias("spelling")
    ).distinct()
    seat = F.struct("source_system", "customer_id").alias("seat")
    level = F.struct(
        tier_number(STANDARD_TIERS).alias("tier"),
        (-F.col("match_score")).alias("shortfall"),
    )
    return _AssignmentGraph(
        row_spellings.select(group_id("spelling", "row_group"), "row_id"),
        look_up(customers, matched_keys, ["spelling"]).select(
            group_id("spelling", "seat_group"), seat, "master_row"
        ),
        pairs.select(
            group_id("spelling", "row_group"),
            group_id("other_spelling", "seat_group"),
            level.alias("level"),
        ),
    )


def _union_by_component(contest: _AssignmentGraph) -> DataFrame:
    """Union the three tables, tagged by ``kind`` and ``component``. A hash collision only merges two components."""
    endpoint_cols = (
        ("row_group", "row_id"),
        ("seat_group", "seat"),
        ("row_group", "seat_group"),
    )
    tables = (
        table.withColumns(
            {"kind": F.lit(kind), "node": F.xxhash64(a), "other": F.xxhash64(b)}
        )
        for kind, (table, (a, b)) in enumerate(zip(contest, endpoint_cols))
    )
    entries = scratch_table(
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    )
    edges = entries.select("node", "other").hint("rebalance", "node")
    return scratch_table(
        look_up(entries, connected_components(edges), ["node"]).drop("node", "other")
    )


def _certain_pairs(contest: _AssignmentGraph) -> DataFrame:
    """Return ``row_id``, ``seat`` and ``level`` for pairs that greedy matching is guaranteed to select.

    Rows whose best links point to the same seat groups form a pool. Without contention, a pool's rows and seats
    pair up by rank. This holds up to the first seat on which a row from another pool has a higher-priority claim,
    i.e. a lower ``(level, row_id)``. The pool with the best link overall is always assigned at least one seat.
    """
    rows, seats, links = contest
    pools = links.groupBy("row_group", "level").agg(
        F.struct(
            "level",
            *(F.bit_xor(F.xxhash64("seat_group", F.lit(n))).alias(n) for n in "ab"),
        ).alias("pool")
    )
    pools = LookupTable(
        pools.groupBy("row_group").agg(F.min("pool").alias("pool")), ["row_group"]
    )
    pool_rows = scratch_table(
        pools.attach(rows).groupBy("row_id").agg(F.min("pool").alias("pool"))
    )

    first_rows = (
        rows.join(pool_rows, "row_id")
        .groupBy("row_group", "pool")
        .agg(F.min("row_id").alias("row_id"))
    )
    first_rows = top_per_key(first_rows, ["row_group"], ["row_id"], 2).drop("rank")
    claim = F.struct("level", "row_id")
    claims = (
        look_up(links, first_rows, ["row_group"])
        .groupBy("seat_group", "pool")
        .agg(F.min(claim).alias("claim"))
    )
    claims = LookupTable(
        top_per_key(claims, ["seat_group"], ["claim"], 2), ["seat_group"]
    )

    # A pool is eligible only if it has the highest-priority claim on each of its seat groups.
    targets = (
        pools.attach(links)
        .filter(F.col("level") == F.col("pool.level"))
        .select("pool", "seat_group")
        .distinct()
    )
    top_claims = claims.attach(targets.withColumnRenamed("pool", "own")).filter(
        F.col("rank") == 1
    )
    outranked_pools = (
        top_claims.filter(F.col("pool") != F.col("own")).select("own").distinct()
    )
    eligible = look_up(
        top_claims.select("own", "seat_group"), outranked_pools, ["own"], "left_anti"
    )
    pool_seats = first_per_key(
        look_up(seats, eligible, ["seat_group"]).drop("seat_group"),
        ["own", "seat"],
        ["master_row"],
    )

    seat_claims = (
        claims.attach(seats).groupBy("seat", "pool").agg(F.min("claim").alias("claim"))
    )
    competing_claim = F.min(
        F.when(F.col("pool") != F.col("own"), F.col("claim"))
    ).alias("rival")
    pool_seats = look_up(
        pool_seats, top_per_key(seat_claims, ["seat"], ["claim"], 2), ["seat"]
    ).groupBy(*pool_seats.columns)
    pool_seats = scratch_table(
        pool_seats.agg(competing_claim).withColumnRenamed("own", "pool")
    )

    ranked = with_rank(pool_rows, "pool", ["row_id"]), with_rank(
        pool_seats, "pool", ["master_row"]
    ).drop("n_rows")
    pairs = scratch_table(
        DataFrame.join(*ranked, ["pool", "rank"]).withColumn(
            "level", F.col("pool.level")
        )
    )
    conflicts = (
        pairs.filter(F.col("rival") < claim)
        .groupBy("pool")
        .agg(F.min("rank").alias("first_doubt"))
    )
    guaranteed = look_up(pairs, conflicts, ["pool"], "left").filter(
        F.expr("first_doubt IS NULL OR rank < first_doubt")
    )
    return guaranteed.select("row_id", "seat", "level")


def _remove_assigned(contest: _AssignmentGraph, pairs: DataFrame) -> _AssignmentGraph:
    """Remove assigned rows and seats, then prune links to empty groups and groups with no links."""
    rows = scratch_table(contest.rows.join(pairs, "row_id", "left_anti"))
    seats = scratch_table(
        look_up(contest.seats, pairs.select("seat"), ["seat"], "left_anti")
    )
    links = contest.links
    for members, group_col in ((rows, "row_group"), (seats, "seat_group")):
        links = look_up(
            links, members.select(group_col).distinct(), [group_col], "left_semi"
        )
    rows, seats = (
        look_up(members, links.select(group_col).distinct(), [group_col], "left_semi")
        for members, group_col in ((rows, "row_group"), (seats, "seat_group"))
    )
    return _AssignmentGraph(rows, seats, links)


def _assign_in_partitions(entries: DataFrame) -> DataFrame:
    flat = entries.select(
        "component",
        "kind",
        "level.*",
        "row_group",
        "seat_group",
        "row_id",
        "master_row",
        "seat.*",
    )
    sorted_entries = flat.repartition("component").sortWithinPartitions(
        *flat.columns[:4], "row_id", "master_row"
    )
    return sorted_entries.mapInArrow(
        _assign_components, sorted_entries.select(*_OUTPUT_COLUMNS).schema
    )


def _assign_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for schema, schema_batches in groupby(
        batches, lambda batch: batch.select(_OUTPUT_COLUMNS).schema
    ):
        entries = (
            entry
            for batch in schema_batches
            for entry in zip(*batch.to_pydict().values())
        )
        assignments = (
            pair
            for _, component in groupby(entries, itemgetter(0))
            for pair in _assign_greedily(component)
        )
        for chunk in batched(assignments, _OUTPUT_BATCH_ROWS):
            yield pa.record_batch(list(zip(*chunk)), schema)


def _assign_greedily(entries: Iterable[tuple]) -> Iterator[tuple]:
    """Assign each row to its first available linked seat, in order of level and then ``row_id``."""
    queues = defaultdict(deque)
    links_by_level = defaultdict(lambda: defaultdict(list))
    assigned = set()
    for (
        _,
        _,
        tier,
        negated_score,
        row_group,
        seat_group,
        row_id,
        master_row,
        *seat,
    ) in entries:
        if seat_group is None:
            queues[row_group].append((row_id, row_id))
        elif row_group is None:
            queues[seat_group].append((master_row, tuple(seat)))
        else:
            links_by_level[tier, negated_score][row_group].append(seat_group)

    def peek_unassigned(group: bytes) -> tuple | None:
        queue = queues[group]
        while queue and queue[0][1] in assigned:
            queue.popleft()
        return queue[0] if queue else None

    for level, targets in links_by_level.items():
        row_heap = [
            (row, group) for group in targets if (row := peek_unassigned(group))
        ]
        heapify(row_heap)
        while row_heap:
            (_, row_id), group = heappop(row_heap)
            if best_seat := min(
                filter(None, map(peek_unassigned, targets[group])), default=None
            ):
                assigned.update((row_id, best_seat[1]))
                yield row_id, *best_seat[1], *level
                if row := peek_unassigned(group):
                    heappush(row_heap, (row, group))
