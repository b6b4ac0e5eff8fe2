"""Input profiling queries for sizing and configuring a run."""

from pyspark.sql import DataFrame, SparkSession

from placeknit.operators import profiling
from placeknit.operators.totals import union_sides
from placeknit.plans import inputs
from placeknit.roles import INCOMING_COLUMNS, MASTER_COLUMNS
from placeknit.sources.tables import read_table


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and consistency of ZIPs, names and addresses in both tables."""
    master, incoming = inputs.raw_locations(spark, data_dir)
    profiles = profiling.profile_fields(
        master, MASTER_COLUMNS
    ), profiling.profile_fields(incoming, INCOMING_COLUMNS)
    return union_sides(*profiles, "*")


def decimal_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile coordinate precision per source system, to help choose the geo cell size."""
    incoming = read_table(spark, data_dir, "incoming_locations")
    return profiling.profile_coordinate_precision(
        incoming, "source_system", ["latitude", "longitude"]
    )


def distinct_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct master ZIPs, ranked by first appearance."""
    return profiling.rank_zips_by_first_seen(inputs.master(spark, data_dir))


def zip_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each ZIP block in both tables, to estimate a run's cost and skew."""
    return profiling.profile_zip_blocks(
        inputs.master(spark, data_dir), inputs.incoming(spark, data_dir)
    )


def geo_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the master and incoming rows in each geo cell of the master."""
    return profiling.profile_geo_cells(
        inputs.master(spark, data_dir), inputs.incoming(spark, data_dir)
    )


def first_id_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first customer per ZIP and match key, along with the customers it shadows."""
    return profiling.get_first_customer_per_key(inputs.candidates(spark, data_dir))


def chain_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business names shared by customers across many ZIPs."""
    return profiling.find_chain_names(inputs.candidates(spark, data_dir))


def distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming locations that are identical after cleaning."""
    return profiling.deduplicate_locations(inputs.incoming(spark, data_dir))


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source system's distinct location count, per week and overall."""
    return profiling.estimate_distinct_locations(inputs.incoming(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ZIPs, names and addresses that are frequent enough to skew a run."""
    return profiling.find_hot_keys(inputs.incoming(spark, data_dir))
