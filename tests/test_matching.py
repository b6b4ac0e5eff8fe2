"""Tests for the public matching API on small, handwritten datasets."""

from dataclasses import replace
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from placeknit import (
    ColumnRoleError,
    LocationColumns,
    MatchSettings,
    best_match,
    match_locations,
)
from tests.support import counting_jobs, collect_rows

LOCATION_FIELDS = "ZIP string, NAME string, `Street Address` string, `geo.lat` double, `geo.lon` double"
INCOMING_COLUMNS = LocationColumns(
    "ZIP", "NAME", "Street Address", "geo.lat", "geo.lon", row="line"
)
MASTER_COLUMNS = replace(INCOMING_COLUMNS, customer="ID")
NAME_ONLY_COLUMNS = replace(INCOMING_COLUMNS, address=None, lat=None, lon=None)
NO_MATCH = (None, None, None)


def place(
    zip_code="11111", name="Alpha Cafe", address="100 Main St", lat=10.0, lon=10.0
):
    return zip_code, name, address, lat, lon


@pytest.fixture
def tables(frame):
    def build_tables(master_rows, incoming_rows):
        master_df = frame(
            [(line, *row) for line, row in enumerate(master_rows)],
            f"line int, ID string, {LOCATION_FIELDS}",
        )
        return master_df, frame(
            [(line, *row) for line, row in enumerate(incoming_rows)],
            f"line int, {LOCATION_FIELDS}",
        )

    return build_tables


@pytest.fixture
def outcomes(tables):
    """Provide a function that returns the matched customer ID, score and tier for each incoming row, in input order."""

    def run_matching(master_rows, incoming_rows, columns=INCOMING_COLUMNS, **options):
        result = match_locations(
            *tables(master_rows, incoming_rows),
            MASTER_COLUMNS,
            columns,
            keep_all=True,
            **options,
        )
        return [
            row[1:]
            for row in sorted(
                collect_rows(
                    result.select("line", "customer_id", "match_score", "match_type")
                )
            )
        ]

    return run_matching


def test_result_contains_cleaned_columns_and_match_columns(tables):
    master_df, incoming_df = tables(
        [
            ("1", "12345", "Alpha Cafe", "100 Main St.", 34.05, -118.25),
            ("2", "54321", "Beta Bistro", "200 Oak Ave", 36.12, -115.17),
        ],
        [
            ("12345-6789", "ALPHA cafe!", None, 34.051, -118.25),
            ("99999", "Gamma Grill", "300 Pine Rd.", 40.0, -120.0),
        ],
    )
    matched_row = (
        0,
        "12345",
        "alpha cafe",
        "",
        34.05,
        -118.25,
        "alpha cafe",
        100.0,
        "1",
        True,
        "lat-long",
    )
    unmatched_row = (
        1,
        "99999",
        "gamma grill",
        "300 pine rd",
        40.0,
        -120.0,
        None,
        None,
        None,
        False,
        None,
    )
    all_rows_df = match_locations(
        master_df,
        incoming_df,
        MASTER_COLUMNS,
        INCOMING_COLUMNS,
        decimals=2,
        keep_all=True,
    )
    assert all_rows_df.columns == [
        *incoming_df.columns,
        "best_match",
        "match_score",
        "customer_id",
        "is_matched",
        "match_type",
    ]
    assert sorted(collect_rows(all_rows_df)) == [matched_row, unmatched_row]
    assert collect_rows(
        match_locations(
            master_df, incoming_df, MASTER_COLUMNS, INCOMING_COLUMNS, decimals=2
        )
    ) == [matched_row]


def test_rows_unmatched_by_geo_tier_fall_back_to_address_tier(outcomes):
    incoming_rows = [
        place(),
        place(),
        place(name="Alpha Cafe North"),
        place(lat=10.00051),
        place(lat=float("nan")),
    ]
    address_matches = [("a", score, "address-zip") for score in (88.0, 100.0, 100.0)]
    assert (
        outcomes([("a", *place(lat=10.00049))], incoming_rows)
        == [("a", 100.0, "lat-long")] * 2 + address_matches
    )


def test_ties_resolve_to_first_master_row_with_non_null_id(outcomes):
    master_rows = [
        (None, *place(name="abcde")),
        ("z", *place(name="abcdy")),
        ("b", *place(name="abcdx")),
        ("a", *place(name="abcdy")),
    ]
    assert outcomes(master_rows, [place(name="abcde")]) == [("z", 80.0, "lat-long")]


def test_blank_values_match_each_other_but_nulls_do_not(outcomes):
    master_rows = [("a", *place("???", "!!!")), ("b", *place(None))]
    assert outcomes(master_rows, [place("TBD", "..."), place(None)]) == [
        ("a", 100.0, "lat-long"),
        NO_MATCH,
    ]


def test_thresholds_and_decimals_are_configurable(outcomes):
    incoming_rows = [place(name="alpah cafe"), place(lat=10.4)]
    strict_settings = MatchSettings(geo_threshold=100, address_threshold=100)
    assert outcomes(
        [("a", *place())], incoming_rows, settings=strict_settings, decimals=0
    ) == [NO_MATCH, ("a", 100.0, "lat-long")]


def test_cross_zip_matching_is_opt_in(outcomes):
    master_rows = [("a", *place())]
    incoming_rows = [place("99999"), place(None)]
    assert outcomes(master_rows, incoming_rows) == [NO_MATCH, NO_MATCH]
    assert (
        outcomes(master_rows, incoming_rows, settings=MatchSettings(cross_zip=True))
        == [("a", 100.0, "address-any")] * 2
    )


def test_name_zip_matching_is_opt_in(outcomes):
    master_rows = [("a", *place())]
    incoming_rows = [place()]
    assert outcomes(master_rows, incoming_rows, NAME_ONLY_COLUMNS) == [NO_MATCH]
    assert outcomes(
        master_rows,
        incoming_rows,
        NAME_ONLY_COLUMNS,
        settings=MatchSettings(name_threshold=75),
    ) == [("a", 100.0, "name-zip")]


@pytest.mark.parametrize("length", [5, 300])
def test_zip_order_skips_zips_whose_rows_are_already_matched(spark, outcomes, length):
    # Each ZIP's only incoming row also matches a master row in the previous ZIP, so every second ZIP is skipped.
    names = [chr(0x4E00 + n) * 12 for n in range(length + 1)]
    master_rows = [
        (str(n), *place(str(n), names[n + offset], ""))
        for n in range(length)
        for offset in (0, 1)
    ]
    incoming_rows = [place(str(n), names[n], "") for n in range(length)]
    with counting_jobs(spark) as job_ids:
        matches = outcomes(
            master_rows, incoming_rows, settings=MatchSettings(zip_order=True)
        )
    assert [customer_id for customer_id, *_ in matches] == [
        str(n - n % 2) for n in range(length)
    ]
    assert len(job_ids) < 50


def test_zip_order_matches_rows_after_many_skipped_zips(outcomes):
    # Only the last two ZIPs have incoming rows.
    master_rows = [(str(n), *place(str(n))) for n in range(1, 23)]
    incoming_rows = [place(None), place("21", "Beta Bistro", "7 Oak Ave"), place("22")]
    matches = outcomes(
        master_rows, incoming_rows, settings=MatchSettings(zip_order=True)
    )
    assert matches == [
        ("21", 100.0, "address-zip"),
        NO_MATCH,
        ("21", 100.0, "address-zip"),
    ]


def test_skipped_tier_is_logged(outcomes, caplog):
    outcomes([("a", *place())], [place()], replace(INCOMING_COLUMNS, address=None))
    assert "address-zip is skipped" in caplog.text and "lat-long" not in caplog.text


def test_row_id_columns_are_optional(tables):
    master_rows = [(customer_id, *place()) for customer_id in "zab"]
    incoming_rows = [place(name="Other"), place(), place()]
    master_df, incoming_df = (
        df.drop("line") for df in tables(master_rows, incoming_rows)
    )
    result = match_locations(
        master_df,
        incoming_df,
        replace(MASTER_COLUMNS, row=None),
        replace(INCOMING_COLUMNS, row=None),
        keep_raw=True,
    )
    assert (
        collect_rows(result)
        == [(*place(), "alpha cafe", 100.0, "z", True, "lat-long")] * 2
    )
    matches_df = best_match(
        master_df,
        incoming_df,
        "NAME",
        "NAME",
        row_id=None,
        master_row=None,
        customer_id="ID",
    )
    assert sorted(collect_rows(matches_df.select("row_id", "customer_id"))) == [
        (1, None),
        (2, "z"),
        (3, "z"),
    ]


def test_extra_columns_pass_through_unchanged(frame, tables):
    timestamp = datetime(2025, 3, 3, 1, 2, 3, 456789, tzinfo=UTC)
    extra_values = (
        "x",
        Decimal("1.50"),
        date(2025, 3, 3),
        {"at": timestamp},
        [1, None],
        [("k", "v")],
        b"\0",
        7,
    )
    schema = (
        "line string, code string, title string, name string, lat decimal(5, 2), zip date, "
        "point struct<at: timestamp>, list array<int>, pairs map<string, string>, raw binary, row_id int"
    )
    master_df, _ = tables([("a", *place())], [])
    incoming_df = frame([("k", "11111", "Alpha Cafe", *extra_values)], schema)
    columns = LocationColumns("code", "title", row="line")
    result = match_locations(
        master_df,
        incoming_df,
        MASTER_COLUMNS,
        columns,
        settings=MatchSettings(name_threshold=75),
    )
    assert collect_rows(result) == [
        (
            "k",
            "11111",
            "alpha cafe",
            *extra_values,
            "alpha cafe",
            100.0,
            "a",
            True,
            "name-zip",
        )
    ]


def test_invalid_column_roles_fail_fast_with_descriptive_errors(tables):
    master_df, incoming_df = tables([], [])
    with pytest.raises(ColumnRoleError, match=r"incoming.*\['street'\]"):
        match_locations(
            master_df,
            incoming_df,
            MASTER_COLUMNS,
            replace(INCOMING_COLUMNS, address="street"),
        )
    with pytest.raises(ColumnRoleError, match=r"master.*\['ID'\]"):
        match_locations(
            master_df.drop("ID"), incoming_df, MASTER_COLUMNS, INCOMING_COLUMNS
        )
    with pytest.raises(ColumnRoleError, match="customer role"):
        match_locations(master_df, incoming_df, INCOMING_COLUMNS, INCOMING_COLUMNS)
    with pytest.raises(ColumnRoleError, match="name role"):
        LocationColumns("ZIP", None)


def test_prefix_resolves_name_collision_with_match_columns(tables):
    master_df, _ = tables([("a", *place())], [])
    incoming_df = master_df.withColumnRenamed("ID", "CUSTOMER_ID")
    with pytest.raises(ColumnRoleError, match="prefix"):
        match_locations(master_df, incoming_df, MASTER_COLUMNS, INCOMING_COLUMNS)
    result = match_locations(
        master_df, incoming_df, MASTER_COLUMNS, INCOMING_COLUMNS, prefix="found_"
    )
    assert collect_rows(result.select("CUSTOMER_ID", "found_customer_id")) == [
        ("a", "a")
    ]


def test_best_match_does_not_normalize_text(tables):
    input_dfs = tables(
        [("a", *place())],
        [place(name=name) for name in ("Alpha Cafe", "Alpah Cafe", "alpha cafe", None)],
    )
    matches_df = best_match(
        *input_dfs,
        "NAME",
        "NAME",
        90,
        row_id="line",
        master_row="line",
        customer_id="ID",
    )
    assert sorted(collect_rows(matches_df)) == [
        (0, "Alpha Cafe", 100.0, "a", True),
        (1, "Alpha Cafe", 90.0, "a", True),
        (2, *NO_MATCH, False),
        (3, *NO_MATCH, False),
    ]
