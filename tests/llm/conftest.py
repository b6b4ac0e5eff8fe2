import duckdb
import pyarrow.parquet as pq
import pytest

from placeknit.operators.joins import BROADCAST_BYTES_SETTING
from placeknit.operators.tiling import TILE_ROWS_SETTING
from tests.support import configured


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return a function that reads the given columns of a sample table as row tuples."""

    def read_table(table, *columns):
        return list(
            zip(
                *pq.read_table(f"{sample_dir}/{table}.parquet", columns=list(columns))
                .to_pydict()
                .values()
            )
        )

    return read_table


@pytest.fixture(scope="session")
def by_sql(sample_dir):
    """Return a function that runs a SQL statement on the sample tables in DuckDB and fetches the rows."""

    def run_query(statement):
        with duckdb.connect() as connection:
            for table in ("documents", "benchmark"):
                connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(
                    table
                )
            return connection.sql(statement).fetchall()

    return run_query


@pytest.fixture
def large_cluster(spark):
    """Force large-table query plans by disabling size-based broadcasts and lowering the hot key threshold."""
    settings = {
        BROADCAST_BYTES_SETTING: "0",
        TILE_ROWS_SETTING: "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, settings):
        yield
