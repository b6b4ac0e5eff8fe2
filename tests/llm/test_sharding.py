import random
import zlib
from collections import Counter, defaultdict

import pytest

from placeknit.llm import sharding
from placeknit.llm.queries import balanced_shards
from placeknit.llm.sharding import (
    balance_groups,
    largest_differencing,
    build_shard_manifest,
    write_shards,
)
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows


def compute_shard_sizes(sizes_and_shards):
    loads = Counter()
    for size, shard in sizes_and_shards:
        loads[shard] += size
    return sorted(loads.values())


def check_manifest(docs, manifest):
    encoded = [(doc_id, (body or "").encode()) for doc_id, body in docs]
    assert_same_rows(
        [row[:3] for row in manifest],
        [(doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded],
    )
    slots_by_shard = defaultdict(list)
    shards_by_content = defaultdict(set)
    for row in manifest:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_content[row.size, row.text_crc32].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_content.values())
    return compute_shard_sizes((row.size, row.shard) for row in manifest)


def test_sample_shards_are_balanced_within_a_few_bytes(spark, sample, sample_dir):
    manifest = balanced_shards(spark, sample_dir).collect()
    loads = check_manifest(sample("documents", "doc_id", "text"), manifest)
    assert {(row.law, row.shard, row.grown_shard) for row in manifest} == {
        ("bytes", shard, None) for shard in range(16)
    }
    assert loads[-1] - loads[0] < 30


@pytest.mark.parametrize("shards", [2, 3, 7])
def test_largest_differencing_matches_reference_implementation(shards):
    rng = random.Random(shards)
    for count in range(1, 60):
        sizes = [rng.randrange(1, 10**12) for _ in range(count)]
        partitions = [[size] + [0] * (shards - 1) for size in sizes]
        while len(partitions) > 1:
            *partitions, second, first = sorted(
                partitions, key=lambda sums: max(sums) - min(sums)
            )
            partitions.append(
                [a + b for a, b in zip(sorted(first), sorted(second, reverse=True))]
            )
        assert compute_shard_sizes(
            zip(sizes, largest_differencing(sizes, [0] * shards))
        ) == sorted(filter(None, partitions[0]))


def test_edge_case_rows_and_skewed_group(spark, frame, large_cluster, tmp_path):
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 10**5]),
        *[(7, "copy")] * 50,
        (None, "copy"),
        (None, None),
    ]
    docs_df = with_conflicting_columns(
        frame(docs, DOCS_SCHEMA), "shard", "size", "group", "position"
    ).repartition(3)
    manifest = build_shard_manifest(docs_df, 4).collect()
    assert check_manifest(docs, manifest)[-2:] == [5_001, 500_001]

    write_shards(docs_df, str(tmp_path / "shards"), 4)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        collect_rows(written_df.select("document.*")), collect_rows(docs_df)
    )
    assert_same_rows(
        collect_rows(written_df.select("document.doc_id", "shard")),
        [(row.doc_id, row.shard) for row in manifest],
    )


def test_empty_input(frame):
    assert collect_rows(build_shard_manifest(frame([], DOCS_SCHEMA), 16)) == []


def test_balances_skewed_groups_across_multiple_buckets(frame, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_GROUPS_PER_SHARD", 32)
    rng = random.Random(0)
    sizes = [int(rng.lognormvariate(6, 1.2)) + 1 for _ in range(20_000)] + [
        9_000_000,
        1_500_000,
        700_000,
    ]
    assignments = collect_rows(
        balance_groups(frame(list(enumerate(sizes)), "group bigint, size bigint"), 8)
    )
    assert_same_rows([row[:2] for row in assignments], list(enumerate(sizes)))
    *other_loads, max_load = compute_shard_sizes(row[1:] for row in assignments)
    assert (
        max_load == 9_000_000
        and len(other_loads) == 7
        and other_loads[-1] - other_loads[0] < 60
    )


@pytest.mark.parametrize(
    "sizes, shards, loads",
    [
        ([8, 7, 6, 5, 4], 2, [14, 16]),
        ([8, 7, 6, 5, 4], 3, [8, 11, 11]),
        ([3, 1], 1, [4]),
    ],
)
def test_largest_differencing_on_known_examples(sizes, shards, loads):
    assert (
        compute_shard_sizes(zip(sizes, largest_differencing(sizes, [0] * shards)))
        == loads
    )


def test_largest_differencing_balances_better_than_greedy_assignment():
    rng, greedy_loads = random.Random(1), [0] * 4
    sizes = [rng.randrange(10**9) for _ in range(400)]
    for size in sorted(sizes, reverse=True):
        greedy_loads[greedy_loads.index(min(greedy_loads))] += size
    loads = compute_shard_sizes(zip(sizes, largest_differencing(sizes, [0] * 4)))
    assert 10 * (loads[-1] - loads[0]) < max(greedy_loads) - min(greedy_loads)
