"""Schemas and readers for the input tables, each a Parquet file or directory under a common data directory."""

from pyspark.sql import DataFrame, SparkSession

from placeknit.sources.folders import Folder

_CUSTOMER_FIELDS = (
    "postal_code string, customer_desc string, street_address string, "
    "latitude_coordinate double, longitude_coordinate double, region string"
)

SCHEMAS = {
    "master_locations": f"master_row bigint, customer_id bigint, {_CUSTOMER_FIELDS}",
    "incoming_locations": (
        "row_id bigint, postal_code string, customer_desc string, street_address_line_1 string, latitude string, "
        "longitude string, state_province_name string, source_system string, observed_at timestamp"
    ),
    "master_changes": (
        f"change_id bigint, customer_id bigint, changed_at timestamp, is_deleted boolean, {_CUSTOMER_FIELDS}"
    ),
    "feeds": (
        "feed string, header_line string, zip_col string, name_col string, address_col string, lat_col string, "
        "long_col string, lat_long_tolerance double, keep_all boolean"
    ),
    "feed_records": "record_id bigint, feed string, record_text string",
    "reviewed_pairs": "review_id bigint, row_id bigint, master_row bigint, is_same boolean",
    "labelled_addresses": (
        "label_id bigint, street_address string, house_number string, street string, unit string, notes string"
    ),
    "postal_areas": (
        "postal_code string, town string, state_code string, state_name string, "
        "center_latitude double, center_longitude double"
    ),
}

_MIN_REPARTITION_BYTES = 2 * 2**20
_ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return read_parquet(spark, f"{data_dir}/{table_name}.parquet", SCHEMAS[table_name])


def read_parquet(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read a Parquet file or directory for expensive per-row processing.

    Read parallelism is limited by the number of row groups, so a table with only a few is
    repartitioned to use all cores. Very small and large tables keep their input partitioning.
    """
    df = spark.read.load(path, "parquet", schema)
    parallelism = spark.sparkContext.defaultParallelism
    is_medium_sized = (
        _MIN_REPARTITION_BYTES
        < Folder(spark, path).size_in_bytes()
        < parallelism * _ROW_GROUP_BYTES / 2
    )
    if is_medium_sized and len(df.inputFiles()) <= parallelism / 2:
        return df.repartition(parallelism, df.columns[0])
    return df
