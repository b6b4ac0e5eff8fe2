"""Tests for the properties that let the operators scale to large and skewed tables."""

import random
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from statistics import median

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placeknit.operators import assignment, text_search, tiling
from placeknit.operators.assignment import match_one_to_one
from placeknit.operators.duplicates import find_duplicate_pairs
from placeknit.operators.graph import connected_components
from placeknit.operators.joins import (
    BROADCAST_BYTES_SETTING,
    look_up,
    salted_join,
    with_key_totals,
)
from placeknit.operators.lineage import removing_scratch_tables, scratch_table
from placeknit.operators.near_copies import find_cross_zip_duplicates
from placeknit.operators.ranking import compute_exact_medians, with_row_number
from placeknit.operators.similarity_join import Tier
from placeknit.plans import cleaning, inputs, linkage
from placeknit.sources.folders import Folder
from tests.awkward_tables import (
    generate_edge_case_rows,
    generate_text_variants,
    write_tables,
)
from tests.brute_force.data import ReferenceData
from tests.brute_force.upkeep import components
from tests.brute_force.values import group_by
from tests.support import assert_same_rows, check_query, configured, collect_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def make_skewed_df(spark, num_rows, value_col):
    """Build a DataFrame where a third of the rows have key 0 and every other key has only a few rows."""
    row_id = F.col("id")
    return spark.range(num_rows).select(
        F.when(row_id % 3 == 0, 0).otherwise(row_id % (num_rows // 10)).alias("key"),
        row_id.alias(value_col),
    )


@pytest.mark.parametrize(("inline", "broadcast"), [(10, 10), (0, 10), (0, 0)])
def test_hot_block_is_split_into_bounded_tiles_covering_each_pair_once(
    spark, monkeypatch, inline, broadcast
):
    monkeypatch.setattr(tiling, "MAX_INLINE_BLOCKS", inline)
    monkeypatch.setattr(tiling, "MAX_BROADCAST_BLOCKS", broadcast)
    left_df = make_skewed_df(spark, 30_000, "a")
    right_df = make_skewed_df(spark, 9_000, "b")
    with configured(spark, {tiling.TILE_ROWS_SETTING: "1000"}):
        plan = tiling.plan_tiles(left_df, right_df, ["key"], pair_cost=0.001)

    def count_tile_rows(left_table, right_table):
        counts = [
            Counter(zip(side["key"].to_pylist(), side["_tile"].to_pylist()))
            for side in (left_table, right_table)
        ]
        yield [
            pa.array([count[tile] for tile in counts[0]], pa.int64())
            for count in counts
        ]

    sides = plan.assign(left_df, "left", ["a"]), plan.assign(right_df, "right", ["b"])
    tile_sizes = collect_rows(
        plan.apply(
            *sides, count_tile_rows, StructType.fromDDL("ours bigint, theirs bigint")
        )
    )
    left_counts, right_counts = (
        Counter(key for key, _ in collect_rows(side)) for side in (left_df, right_df)
    )
    assert max(map(max, tile_sizes)) < 1200
    assert sum(a * b for a, b in tile_sizes) == sum(
        left_counts[key] * right_counts[key] for key in left_counts
    )


def test_udf_batch_size_is_bounded_with_many_small_blocks(spark):
    df = spark.range(600_000).select((F.col("id") % 50_000).alias("key"))
    plan = tiling.plan_tiles(df, df, ["key"], pair_cost=0.001)
    sides = plan.assign(df, "left", ["key"]), plan.assign(df, "right", ["key"])
    sizes_df = plan.apply(
        *sides,
        lambda a, b: [[pa.array([len(a) + len(b)])]],
        StructType.fromDDL("size bigint"),
    )
    max_batch_size, total_rows = sizes_df.agg(F.max("size"), F.sum("size")).first()
    assert max_batch_size < 40_000 and total_rows == 1_200_000


def test_salted_join_matches_plain_join(spark):
    left_df = make_skewed_df(spark, 300, "a")
    right_df = make_skewed_df(spark, 150, "b")
    with configured(spark, {tiling.TILE_ROWS_SETTING: "20"}):
        assert sorted(collect_rows(salted_join(left_df, right_df, ["key"]))) == sorted(
            collect_rows(left_df.join(right_df, "key"))
        )


@pytest.mark.parametrize(
    ("limit", "join"), [("1000000", "BroadcastHashJoin"), ("0", "SortMergeJoin")]
)
def test_look_up_broadcasts_only_small_tables(spark, plan_of, limit, join):
    df = make_skewed_df(spark, 300, "a")
    lookup_df = spark.range(20).selectExpr("id as key", "-id as b")
    with configured(
        spark, {tiling.TILE_ROWS_SETTING: "20", BROADCAST_BYTES_SETTING: limit}
    ):
        joined_df = look_up(df, lookup_df, ["key"], "left")
    assert re.search(r"\w+Join", plan_of(joined_df))[0] == join
    assert_same_rows(
        collect_rows(joined_df), collect_rows(df.join(lookup_df, "key", "left"))
    )


@pytest.mark.parametrize("join", [look_up, salted_join])
def test_salting_supports_column_names_that_need_quoting(spark, join):
    df = make_skewed_df(spark, 300, "a").withColumnRenamed("a", "geo.lat")
    lookup_df = spark.range(20).selectExpr("id as key")
    with configured(
        spark, {tiling.TILE_ROWS_SETTING: "20", BROADCAST_BYTES_SETTING: "0"}
    ):
        assert_same_rows(
            collect_rows(join(df, lookup_df, ["key"])),
            collect_rows(df.join(lookup_df, "key")),
        )


def test_highly_compressible_table_with_many_rows_is_not_broadcast(spark, plan_of):
    lookup_df = spark.range(2_000_000, numPartitions=1).select(
        F.lit(1).cast("bigint").alias("key")
    )
    assert (
        re.search(
            r"\w+Join",
            plan_of(look_up(make_skewed_df(spark, 30, "a"), lookup_df, ["key"])),
        )[0]
        == "SortMergeJoin"
    )


def test_key_totals_avoid_single_window_partition_for_hot_key(spark):
    df = make_skewed_df(spark, 3_000, "a")
    aggregations = {"n": F.count("*"), "last": F.max("a")}
    with configured(spark, {tiling.TILE_ROWS_SETTING: "100", **NO_COALESCE_CONF}):
        actual = collect_rows(
            with_key_totals(df, "key", aggregations).select("*", F.spark_partition_id())
        )
    expected_df = df.join(df.groupBy("key").agg(*aggregations.values()), "key")
    assert_same_rows([row[:-1] for row in actual], collect_rows(expected_df))
    assert len({row[-1] for row in actual if row[0] == 0}) > 1


def test_scratch_table_cleanup_is_scoped_to_current_thread(spark):
    with removing_scratch_tables(), ThreadPoolExecutor() as pool:
        current_thread_df = scratch_table(spark.range(3))
        other_thread_df = pool.submit(scratch_table, spark.range(3)).result()
    assert [
        Folder(spark, df.inputFiles()[0]).exists()
        for df in (current_thread_df, other_thread_df)
    ] == [False, True]


def copies(spark, num_rows, **overrides):
    """Build cleaned duplicate rows for one synthetic place, each with its own ids."""
    place = {
        "zip": "1",
        "lat": 1.0,
        "lon": 1.0,
        "name": "alpha",
        "address": "1 a st",
        "match_key": "alpha 1 a st",
    }
    ids = {
        "row_id": F.col("id"),
        "master_row": F.col("id"),
        "customer_id": -F.col("id"),
        "source_system": F.lit("a"),
    }
    return spark.range(num_rows).withColumns(
        {**{name: F.lit(value) for name, value in place.items()}, **ids, **overrides}
    )


def test_pair_generation_for_large_duplicate_groups_is_balanced_across_tasks(spark):
    group_id = F.col("id") % 2
    df = copies(spark, 2_000, zip=group_id.cast("string"), customer_id=group_id)
    partition_sizes = [
        count
        for _, count in find_cross_zip_duplicates(df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 1_000**2 and max(partition_sizes) < 1.5 * sum(
        partition_sizes
    ) / min(5, spark.sparkContext.defaultParallelism)
    assert (
        find_duplicate_pairs(copies(spark, 600, customer_id=group_id)).count() == 300**2
    )


@pytest.mark.parametrize(("limit", "passes"), [(200_000, 0), (100, 1)])
def test_identical_rows_are_assigned_to_identical_customers_in_bulk(
    spark, monkeypatch, limit, passes
):
    original_certain_pairs = assignment._certain_pairs
    link_counts = []
    monkeypatch.setattr(
        assignment,
        "_certain_pairs",
        lambda c: link_counts.append(c.links.count()) or original_certain_pairs(c),
    )
    links_df = match_one_to_one(
        copies(spark, 2_010), copies(spark, 2_000), links_per_task=limit
    )
    assert sorted(collect_rows(links_df)) == [
        (n, "a", -n, 100.0, "lat-long") for n in range(2_000)
    ]
    assert link_counts == [2] * passes


def test_approximate_matches_depend_on_band_settings_not_row_count(spark, frame):
    def find_matches(targets_df, **band_options):
        result_df = text_search.search_approximately(
            left_df, targets_df, Tier("text", "text", 85), ["id"], **band_options
        )
        return set(collect_rows(result_df.dropna().select("row", "id")))

    texts = generate_text_variants(2, 300, 60)
    left_df = frame(enumerate(texts[1::2]), "row int, text string")
    right_df = frame(enumerate(texts[::2]), "id bigint, text string")
    unrelated_df = spark.range(1_000, 700_000).select("id", F.col("id").cast("string"))
    two_band_matches = find_matches(right_df, bands=2, band_size=3)
    assert two_band_matches == find_matches(
        right_df.union(unrelated_df), bands=2, band_size=3
    )
    assert 0 < len(two_band_matches) < len(find_matches(right_df))


def test_blocks_absent_from_small_batch_are_pruned_before_shuffle(spark):
    batch_df = spark.range(1, 3).toDF("key")
    master_df = make_skewed_df(spark, 3000, "b")
    with configured(spark, {tiling.TILE_ROWS_SETTING: "100"}):
        assigned_df = tiling.plan_tiles(
            batch_df, master_df, ["key"], pair_cost=0.001
        ).assign(master_df, "right", ["b"])
    assert_same_rows(
        collect_rows(assigned_df.select("key", "b")),
        collect_rows(master_df.filter("key in (1, 2)")),
    )


def test_connected_components_handles_long_chains_and_hubs(spark, frame):
    rng = random.Random(0)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(-(2**63), 1000 + n) for n in range(300)]
        + [(2**63 - 1, 2**63 - 1)]
    )
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    with configured(spark, NO_COALESCE_CONF):
        actual = collect_rows(
            connected_components(frame(edges, "a bigint, b bigint").repartition(4))
        )
    expected = components({node for edge in edges for node in edge}, edges)
    assert len(actual) == len(expected)
    assert all(
        {node for node, _ in rows} == expected[rows[0][0]]
        for rows in group_by(actual, lambda row: row[1]).values()
    )


def test_row_numbers_and_medians_are_correct_across_partitions(spark):
    df = make_skewed_df(spark, 1000, "value")
    with configured(spark, NO_COALESCE_CONF):
        numbered_rows = collect_rows(with_row_number(df, [F.desc("value")], "position"))
        medians = collect_rows(compute_exact_medians(df, ["key"], "value"))
    assert all(position == 1000 - value for _, value, position in numbered_rows)
    groups = group_by(numbered_rows, lambda row: row[0])
    assert sorted(medians) == sorted(
        (key, len(group), median(row[1] for row in group))
        for key, group in groups.items()
    )


def test_one_to_one_matching_handles_components_too_large_for_one_task(
    spark, data_root, tmp_path
):
    data = ReferenceData(
        write_tables(data_root / "sf0.001", tmp_path, generate_edge_case_rows(seed=3))
    )
    links_df = match_one_to_one(
        inputs.incoming(spark, data.folder),
        inputs.candidates(spark, data.folder),
        links_per_task=2,
    )
    check_query(linkage.one_to_one_match, data, collect_rows(links_df))


def test_match_cascade_shuffles_once_and_prunes_unused_columns(
    spark, data_root, plan_of
):
    plan = plan_of(linkage.match_projection(spark, str(data_root / "sf0.01")))
    operator_counts = Counter(re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE))
    assert operator_counts["Exchange"] == operator_counts["FlatMapGroupsInArrow"] == 1
    assert "IsNotNull(customer_id)" in plan
    assert not re.search("ReadSchema.*(region|observed_at|source_system)", plan)


def test_cleaning_stays_in_jvm_and_is_not_recomputed_by_filters(
    spark, data_root, plan_of
):
    cleaned_df = cleaning.clean_locations(spark, str(data_root / "sf0.01"))
    plan = plan_of(cleaned_df)
    assert not re.search("Python|Arrow|Exchange", plan)
    assert (
        plan_of(cleaned_df.filter(F.col("lat") > 0)).count("RLIKE")
        == plan.count("RLIKE")
        > 0
    )
    assert not re.search(
        "ReadSchema.*(latitude|customer_desc)", plan_of(cleaned_df.select("zip"))
    )
