"""Process a backlog in incremental loads, so an interruption loses at most one load's work."""

import hashlib
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeknit.operators.lineage import scratch_table
from placeknit.sources.folders import Folder

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def split_into_loads(
    df: DataFrame, id_col: str, num_loads: int
) -> dict[str, DataFrame]:
    """Split a table into up to ``num_loads`` equal ranges of the integer ``id_col``, named by their upper bounds."""
    min_id, max_id, null_count = df.agg(
        F.min(id_col), F.max(id_col), F.count_if(F.col(id_col).isNull())
    ).first()
    if null_count:
        raise ValueError(f"{null_count} rows have no {id_col}")
    bounds = (
        []
        if min_id is None
        else sorted(
            {
                min_id + (max_id + 1 - min_id) * i // num_loads
                for i in range(num_loads + 1)
            }
        )
    )
    ranges = ((start, stop - 1) for start, stop in pairwise(bounds))
    return {
        f"{id_col}_up_to_{upper}": df.filter(F.col(id_col).between(lower, upper))
        for lower, upper in ranges
    }


def write_incremental_loads(
    df: DataFrame, id_col: str, num_loads: int, landing_dir: str
) -> dict[str, DataFrame]:
    """Append new rows to ``landing_dir`` in up to ``num_loads`` loads. Return all its loads by name, oldest first.

    Rows are deduplicated on ``id_col`` against those already in the directory, so each row lands in exactly one
    load, even if it arrives late or out of order. If there are no rows at all, a single empty load is written.
    """
    spark = df.sparkSession
    reader = spark.read.schema(df.schema).option("recursiveFileLookup", True)
    load_names = [
        name for name in Folder(spark, landing_dir).names() if name.startswith("load_")
    ]
    if Folder(spark, landing_dir).exists():
        df = scratch_table(
            df.join(reader.parquet(landing_dir), id_col, "left_anti").select(
                *df.columns
            )
        )
    for label, load_df in (
        split_into_loads(df, id_col, num_loads)
        or ({} if load_names else {"nothing": df})
    ).items():
        load_names.append(f"load_{len(load_names):08d}_{label}")
        Folder(spark, f"{landing_dir}/{load_names[-1]}").publish(load_df.write.parquet)
    return {name: reader.parquet(f"{landing_dir}/{name}") for name in load_names}


def row_checksum(*columns: str | Column) -> Column:
    """Build an order-independent aggregate checksum that detects changed values and added or removed rows."""
    row_hash = F.xxhash64(F.to_json(F.struct(*columns), _LOSSLESS_JSON_OPTIONS)).cast(
        "decimal(20, 0)"
    )
    return F.concat_ws(":", F.count("*"), F.sum(row_hash))


def fingerprint(*dfs: DataFrame) -> str:
    """Return a short content hash of the DataFrames, so a job can detect changes to its input."""
    checksums = [df.agg(row_checksum("*")).first()[0] for df in dfs]
    return hashlib.sha256(repr(checksums).encode()).hexdigest()[:32]
