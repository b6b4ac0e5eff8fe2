"""Link a table that has no primary key by assigning stable surrogate ids."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeknit.operators.cascade import attach_matches
from placeknit.operators.matching import match_locations
from placeknit.roles import INCOMING_COLUMNS, MASTER_COLUMNS, LocationColumns
from placeknit.sources.folders import Folder
from placeknit.sources.loads import fingerprint

KEYLESS_COLUMNS = replace(INCOMING_COLUMNS, row="new_id")


def write_with_surrogate_ids(df: DataFrame, path: str, id_column: str) -> DataFrame:
    """Assign a unique id to every row, including duplicates, write the result, and return the persisted copy.

    Generated ids can change when a task is recomputed, so downstream steps must use only the persisted copy.
    If ``path`` already holds the same rows, their ids are reused. If it holds different rows, raise ``FileExistsError``.
    """
    spark = df.sparkSession
    folder = Folder(df.sparkSession, path)
    if folder.exists() and fingerprint(
        spark.read.parquet(path).drop(id_column)
    ) != fingerprint(df):
        raise FileExistsError(
            f"{folder.path} holds the ids of other rows; store these rows under a new path"
        )
    with_ids = df.select(F.monotonically_increasing_id().alias(id_column), "*")
    folder.publish(with_ids.write.parquet)
    return spark.read.schema(with_ids.schema).parquet(path)


def link_without_key(
    master: DataFrame,
    incoming: DataFrame,
    path: str,
    master_columns: LocationColumns = MASTER_COLUMNS,
    incoming_columns: LocationColumns = KEYLESS_COLUMNS,
) -> DataFrame:
    """Write ``incoming`` to ``path`` with surrogate ids in the ``row`` role, and return the raw rows with their matches."""
    persisted = write_with_surrogate_ids(incoming, path, incoming_columns.row)
    matches = match_locations(master, persisted, master_columns, incoming_columns)
    return attach_matches(persisted, matches, incoming_columns.row)
