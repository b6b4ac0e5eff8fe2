"""Jobs and streams that are stopped in the middle of a write, started again, or given a load twice."""

from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from placeknit.jobs import onboarding
from placeknit.jobs.feed_intake import typed_table_folder
from placeknit.jobs.feed_linkage import result_folder
from placeknit.jobs.master_upkeep import StoredClusters
from placeknit.jobs.row_identity import link_without_key, write_with_surrogate_ids
from placeknit.plans import files, inputs, streams, upkeep
from placeknit.sources.folders import Folder
from placeknit.sources.loads import write_incremental_loads, split_into_loads
from placeknit.sources.stored import KeyedTable
from placeknit.sources.tables import SCHEMAS
from placeknit.streaming.linkage import MatchStream, PendingMatchStream
from placeknit.streaming.runner import read_parquet_stream
from tests.awkward_tables import START_TIME, generate_edge_case_rows, write_tables
from tests.brute_force.data import ReferenceData
from tests.brute_force.files import bind_columns, csv_scan
from tests.brute_force.linkage import attach_matches
from tests.brute_force.upkeep import (
    compute_clusters_before_and_after,
    master_duplicate_clusters,
)
from tests.support import assert_same_rows, check_query, run_in_parallel, collect_rows


@pytest.fixture(scope="module")
def data(data_root, tmp_path_factory):
    return ReferenceData(
        write_tables(
            data_root / "sf0.001",
            tmp_path_factory.mktemp("tables"),
            generate_edge_case_rows(seed=4),
        )
    )


@contextmanager
def stopped_at(ending):
    """Expect a job to die after it has written the folder whose path ends so, but before that is in place."""
    move = Folder.move_to

    def move_or_die(draft, target):
        if target.path.endswith(ending):
            raise RuntimeError("power cut")
        move(draft, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(Folder, "move_to", move_or_die)
        yield


def delete_last_commit(job_folder):
    """Leave a stream as if it had died after storing a batch, but before noting that it had."""
    commits = job_folder / "checkpoint" / "commits"
    last = max(int(path.name) for path in commits.glob("[0-9]*"))
    for name in (str(last), f".{last}.crc"):
        (commits / name).unlink(missing_ok=True)


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_a_keyed_table_takes_each_load_once_and_hides_unfinished_ones(
    spark, frame, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"], patches=2)
    for load, keys in (
        ("a", "xy"),
        ("b/1", ["x", None]),
        ("a", "x"),
        ("c", [None]),
        ("d", "z"),
        ("e", "x"),
        ("c", "y"),
    ):
        table.upsert(
            load, frame([(key, 1) for key in keys], "key string, n bigint"), add_up
        )
    with stopped_at("-f"):
        table.upsert("f", frame([("y", 5)], "key string, n bigint"), add_up)
    assert table.loads() == ["a", "b/1", "c", "d", "e"]
    assert_same_rows(
        collect_rows(table.read()), [("x", 3), ("y", 1), ("z", 1), (None, 2)]
    )
    assert_same_rows(
        collect_rows(table.read(before="d")), [("x", 2), ("y", 1), (None, 2)]
    )


def test_only_new_rows_are_loaded_once_a_table_has_grown(spark, tmp_path):
    def loads(table):
        delivered = write_incremental_loads(table, "id", 3, str(tmp_path / "landing"))
        return [sorted(row.id for row in load.collect()) for load in delivered.values()]

    first = [[-3, -2, -1], [0, 2], [3, 4, 5, 6]]
    assert loads(spark.range(-3, 7).filter("id != 1")) == first
    assert (
        loads(spark.range(-3, 9))
        == loads(spark.range(-3, 9))
        == [*first, [1], [], [7, 8]]
    )


@pytest.fixture(scope="module")
def earlier(data_root, tmp_path_factory):
    """The same tables before some rows with low ids had arrived."""
    rows = generate_edge_case_rows(seed=4)
    for table in ("incoming_locations", "master_changes", "feed_records"):
        rows[table] = [
            row for row in rows[table] if not 2**40 + 3 < row[0] < 2**40 + 90
        ]
    return str(
        write_tables(data_root / "sf0.001", tmp_path_factory.mktemp("tables"), rows)
    )


@pytest.mark.parametrize(
    "query",
    [
        upkeep.merge_master_changes,
        upkeep.crosswalk_upsert,
        streams.stream_match_rates,
        files.feed_linkage_job,
    ],
)
def test_late_rows_with_low_ids_count_exactly_once(
    spark, data, earlier, tmp_path, query
):
    with pytest.raises(AssertionError):
        check_query(query, data, collect_rows(query(spark, earlier, str(tmp_path))))
    check_query(query, data, collect_rows(query(spark, data.folder, str(tmp_path))))


def test_a_folder_with_the_ids_of_other_rows_is_refused(spark, tmp_path):
    write_with_surrogate_ids(spark.range(3), str(tmp_path / "ids"), "new_id")
    with pytest.raises(FileExistsError, match="other rows"):
        write_with_surrogate_ids(spark.range(10), str(tmp_path / "ids"), "new_id")


def test_onboarding_resumes_with_unique_new_ids_and_refuses_other_input(
    spark, data, earlier, tmp_path
):
    with stopped_at("links/batch=2"):
        upkeep.onboard_new_customers(spark, data.folder, str(tmp_path))
    links = collect_rows(
        upkeep.onboard_new_customers(spark, data.folder, str(tmp_path))
    )
    check_query(upkeep.onboard_new_customers, data, links)
    founded = (
        spark.read.parquet(str(tmp_path / "onboarding" / "master"))
        .dropna(subset="founder_row_id")
        .collect()
    )
    assert sorted((c.founder_row_id, c.batch) for c in founded) == sorted(
        (r[0], r[4]) for r in links if r[0] == r[2]
    )
    assert (
        len({c.customer_id for c in founded} - {m.customer_id for m in data.master})
        == len(founded)
        > 0
    )
    with pytest.raises(FileExistsError, match="other input"):
        upkeep.onboard_new_customers(spark, earlier, str(tmp_path))


def test_onboarding_takes_a_further_month_and_keeps_the_finished_ones(
    spark, data, data_root, tmp_path, monkeypatch
):
    rows = generate_edge_case_rows(seed=4)
    further = generate_edge_case_rows(seed=7)["incoming_locations"]
    in_april = START_TIME + timedelta(40)
    rows["incoming_locations"] += [
        (-n, *row[1:-1], in_april) for n, row in enumerate(further, 1)
    ]
    (tmp_path / "tables").mkdir()
    grown = ReferenceData(
        write_tables(data_root / "sf0.001", tmp_path / "tables", rows)
    )
    output = str(tmp_path / "out")
    assert {
        row[-1]
        for row in collect_rows(
            upkeep.onboard_new_customers(spark, data.folder, output)
        )
    } == {None, 1, 2}
    linked, link_load = [], onboarding._link_load
    monkeypatch.setattr(
        onboarding,
        "_link_load",
        lambda load, *rest: linked.append(load) or link_load(load, *rest),
    )
    check_query(
        upkeep.onboard_new_customers,
        grown,
        collect_rows(upkeep.onboard_new_customers(spark, grown.folder, output)),
    )
    # April, and then the rows without a time.
    assert len(linked) == 2


def test_stored_links_and_clusters_follow_any_change_of_the_log_and_its_undoing(
    spark, data, data_root, tmp_path
):
    rows = generate_edge_case_rows(seed=4)
    rows["master_changes"] = [
        (*row[:3], row[0] % 3 == 0, *row[4:]) for row in rows["master_changes"]
    ]
    other = ReferenceData(write_tables(data_root / "sf0.001", tmp_path, rows))

    def follow(query):
        for tables in (data, other, data):
            check_query(
                query,
                tables,
                collect_rows(
                    query(spark, tables.folder, str(tmp_path / query.__name__))
                ),
            )

    run_in_parallel(
        follow, [upkeep.rematch_after_changes, upkeep.recluster_after_changes]
    )


def test_splitting_ids_writes_the_corrected_master_and_the_links_that_move(
    spark, data, tmp_path
):
    new_ids = {
        row[0]: row[-1]
        for row in collect_rows(
            upkeep.split_shared_ids(spark, data.folder, str(tmp_path))
        )
    }
    master, moved = (
        collect_rows(spark.read.parquet(f"{tmp_path}/split_ids/{name}"))
        for name in ("master", "moved_links")
    )
    raw = collect_rows(inputs.raw_locations(spark, data.folder)[0])
    assert_same_rows(
        master,
        [(row, new_ids.get(row, customer), *rest) for row, customer, *rest in raw],
    )
    links = [
        (r.row_id, m.customer, new_ids.get(m.master.master_row, m.customer))
        for r, m in data.matched
    ]
    assert_same_rows(moved, [link for link in links if link[1] != link[2]])
    assert moved


def test_an_unknown_feed_is_stored_with_inferred_types_and_its_zip_as_text(
    spark, data_root, tmp_path
):
    # The records are made up.
    header = "a,b,c,d,e,f,A,"
    known = ReferenceData(data_root / "sf0.001").master[:60]
    fields = [
        (
            m.zip or "00501",
            f" +{n}",
            "TRUE" if n else "false",
            f"{n}e-1",
            2**63 + n,
            f"x{n}",
            "NA",
        )
        for n, m in enumerate(known)
    ]
    texts = [header, '"open', *(",".join(map(str, record)) for record in fields)]
    records = [(-n, "new", raw) for n, raw in enumerate(texts, 1)]
    rows = {"feeds": [("new", header, *"zn", *[None] * 5)], "feed_records": records}
    folder = write_tables(data_root / "sf0.001", tmp_path, rows, keep_sample=True)
    layouts = (
        files.infer_feed_layouts(spark, str(folder), f"{tmp_path}/out")
        .filter("feed = 'new'")
        .orderBy("column_no")
    )
    assert collect_rows(layouts.select("value_type", "inferred_role"))[:2] == [
        ("bigint", "zip"),
        ("bigint", None),
    ]
    table = spark.read.parquet(typed_table_folder(f"{tmp_path}/out", "new")).drop(
        "record_id"
    )
    assert table.schema.simpleString() == (
        "struct<a:string,b:bigint,c:boolean,d:double,e:double,f:string,feed_A:string,feed_:string>"
    )
    expected = [
        (record[0], n, n > 0, n / 10, 2.0**63, f"x{n}", None, None)
        for n, record in enumerate(fields)
    ]
    assert_same_rows(collect_rows(table), expected)


def test_the_side_tables_of_queries(spark, data, tmp_path):
    def stored(query, table, *columns):
        query(spark, data.folder, str(tmp_path))
        return collect_rows(spark.read.parquet(str(tmp_path / table)).select(*columns))

    final = [
        (customer, min(members))
        for customer, members in compute_clusters_before_and_after(data)[1].items()
    ]
    upkeep.recluster_after_changes(spark, data.folder, str(tmp_path))
    clusters = StoredClusters(spark, str(tmp_path / "clusters")).read()
    assert_same_rows(collect_rows(clusters.select("customer_id", "cluster_id")), final)
    assert_same_rows(
        stored(upkeep.golden_records, "id_map", "*"), master_duplicate_clusters(data)
    )
    raw = {
        record.record_id: record.record_text
        for record in data.table("feed_records", "record_id")
    }
    malformed = [
        (row[0], raw[row[0]]) for row in csv_scan(data) if row[2] == "malformed"
    ]
    assert_same_rows(
        stored(files.csv_scan, "quarantine", "record_id", "record_text"), malformed
    )
    assert set(stored(files.bind_columns, "invalid_feeds", "feed")) == {
        ("no_number",),
        ("too_fine",),
        ("twice_named",),
    }


def test_a_batch_of_pending_matches_reads_only_the_weeks_that_it_touches(
    spark, frame, data, tmp_path
):
    def batch(weeks, first_id):
        moments = list(
            enumerate((START_TIME + timedelta(weeks=week) for week in weeks), first_id)
        )
        rows = [
            (n, "00001", "New Place", "1 A St", None, None, None, None, moment)
            for n, moment in moments
        ]
        changes = [
            (n, 5, moment, False, "00001", "New Place", "1 A St", None, None, None)
            for n, moment in moments
        ]
        return job.combine(
            frame(rows, SCHEMAS["incoming_locations"]),
            frame(changes, SCHEMAS["master_changes"]),
        )

    job = PendingMatchStream(inputs.candidates(spark, data.folder), str(tmp_path))
    job.process(batch([0, 10, 20], 0), 0)
    # The files of the middle week are corrupted on purpose, so that reading them would fail.
    for table in ("pending", "changes"):
        for file in sorted((tmp_path / table / "batch=0").glob("week=*"))[1].glob(
            "*.parquet"
        ):
            file.write_bytes(b"unreadable")
    job.process(batch([0, 20], 10), 1)
    expected = [
        (1, 1),
        *((a, b) for ids in ((0, 10), (2, 11)) for a in ids for b in ids),
    ]
    assert_same_rows(collect_rows(job.result().select("row_id", "change_id")), expected)


@pytest.mark.parametrize(
    ("query", "ending"),
    [
        (upkeep.merge_master_changes, f"change_id_up_to_{2**40 + 79}"),
        (upkeep.crosswalk_upsert, f"row_id_up_to_{2**40 + 279}"),
        (upkeep.rematch_after_changes, "_as_update_1"),
        (streams.stream_match_locations, "matches/batch=1"),
        (streams.stream_pending_matches, "fits/batch=1"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_a_stopped_job_finishes_with_the_same_result(
    spark, data, tmp_path, query, ending
):
    with stopped_at(ending):
        query(spark, data.folder, str(tmp_path))
    check_query(query, data, collect_rows(query(spark, data.folder, str(tmp_path))))


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_match_rates,
        streams.stream_master_index,
        streams.stream_drop_resends,
    ],
)
def test_a_batch_that_runs_again_is_not_counted_again(spark, data, tmp_path, query):
    query(spark, data.folder, str(tmp_path))
    delete_last_commit(tmp_path)
    check_query(query, data, collect_rows(query(spark, data.folder, str(tmp_path))))


def test_a_running_stream_takes_up_files_as_they_land(spark, data, tmp_path):
    _, reported = inputs.raw_locations(spark, data.folder)
    job = MatchStream(inputs.candidates(spark, data.folder), str(tmp_path / "job"))
    landing = tmp_path / "landing"
    landing.mkdir()
    running = job.start(
        read_parquet_stream(spark, str(landing), reported.schema),
        every="200 milliseconds",
    )
    try:
        for name, rows in split_into_loads(reported, "row_id", 2).items():
            Folder(spark, str(landing / name)).publish(rows.write.parquet)
            running.processAllAvailable()
    finally:
        running.stop()
    check_query(streams.stream_match_locations, data, collect_rows(job.result()))


def test_the_feed_stream_stores_every_record_once_where_it_belongs(
    spark, data, tmp_path
):
    with stopped_at("ledger/batch=1"):
        streams.stream_feed_ingest(spark, data.folder, str(tmp_path))
    ledger = collect_rows(streams.stream_feed_ingest(spark, data.folder, str(tmp_path)))
    locations, quarantine = (
        spark.read.parquet(str(tmp_path / name)).drop("batch")
        for name in ("locations", "quarantine")
    )
    check_query(streams.stream_feed_ingest, data, ledger)
    assert_same_rows(collect_rows(locations), bind_columns(data))
    assert quarantine.count() == sum(
        count
        for _, outcome, count, _ in ledger
        if outcome in ("malformed", "invalid_feed")
    )


def test_the_feed_job_redoes_only_unfinished_feeds(spark, data, tmp_path):
    with stopped_at("feed-silent"):
        files.feed_linkage_job(spark, data.folder, str(tmp_path))
    finished = Path(result_folder(str(tmp_path), "odd/feed"))
    written = sorted(finished.iterdir())
    check_query(
        files.feed_linkage_job,
        data,
        collect_rows(files.feed_linkage_job(spark, data.folder, str(tmp_path))),
    )
    assert sorted(finished.iterdir()) == written

    own_columns = spark.read.parquet(str(finished)).columns[2:-5]
    faults, quarantine = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("invalid_feeds", "quarantine")
    )
    assert own_columns == [
        "z",
        "n",
        "a",
        "y",
        "x",
        "feed_Customer_Id",
        "feed_",
        "note",
        "feed_note",
    ]
    assert sorted(collect_rows(faults.select("feed", "setting"))) == [
        ("no_number", "lat_long_tolerance"),
        ("no_number", "name_col"),
        ("too_fine", "lat_long_tolerance"),
        ("twice_named", "zip_col"),
    ]
    assert_same_rows(
        collect_rows(quarantine.drop("record_text")),
        [row[:3] for row in csv_scan(data) if row[2] == "malformed"],
    )


def test_rows_without_a_key_keep_the_ids_they_were_first_given(spark, data, tmp_path):
    master, incoming = inputs.raw_locations(spark, data.folder)
    keyless = incoming.drop("row_id")
    path = str(tmp_path / "with_ids")
    first = collect_rows(link_without_key(master, keyless.repartition(3), path))
    assert len({row[0] for row in first}) == len(first)
    assert_same_rows(
        [row[1:] for row in first], [row[1:] for row in attach_matches(data)]
    )
    assert_same_rows(collect_rows(spark.read.parquet(path)), [row[:9] for row in first])
    assert_same_rows(
        collect_rows(link_without_key(master, keyless.repartition(2), path)), first
    )
