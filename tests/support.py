"""Helpers shared by the tests."""

import importlib
import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import duckdb

from placeknit import plans
from placeknit.sources.tables import SCHEMAS
from tests.brute_force import guarantees


def collect_rows(result):
    """Collect a DataFrame or Arrow table into a list of tuples, with timestamps in UTC."""
    table = result.toArrow() if hasattr(type(result), "toArrow") else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected):
    """Assert that two row collections are equal, ignoring order and comparing floats with a tolerance."""

    def sort_rows(rows):
        return sorted(
            map(tuple, rows),
            key=lambda row: [
                f"{v:.9g}" if isinstance(v, float) else str(v) for v in row
            ],
        )

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-8) or (
                math.isnan(a) and math.isnan(b)
            )
        return a == b

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def check_query(query, data, rows):
    """Validate a query's rows against its guarantees if it is approximate, otherwise against its brute-force reference."""
    if hasattr(guarantees, query.__name__):
        getattr(guarantees, query.__name__)(data, rows)
    else:
        reference_module = importlib.import_module(
            query.__module__.replace(plans.__name__, "tests.brute_force")
        )
        assert_same_rows(rows, getattr(reference_module, query.__name__)(data))


def run_in_parallel(func, cases):
    """Map `func` over `cases` in a thread pool, since a single small query leaves most cores idle."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return list(pool.map(func, cases))


def run_sql(statement, data_dir):
    """Run a SQL statement in DuckDB against the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(statement).to_arrow_table()


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def counting_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs this thread started inside the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setJobGroup(group_id, "counted")
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)
