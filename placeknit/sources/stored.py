"""Parquet tables that persist between job runs.

Each write is one directory, committed by a rename and named after its load. Interrupted loads
are invisible to readers, and redelivered loads are detected by name.
Concurrent writers are not supported.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeknit.operators.lineage import checkpoint
from placeknit.operators.ranking import first_per_key
from placeknit.sources.folders import Folder


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    spark = rows.sparkSession
    Folder(spark, path).replace(rows.write.parquet)
    return spark.read.schema(rows.schema).parquet(path)


class BatchTable:
    """A table written in numbered batches.

    It is partitioned by ``batch`` and then by ``partition_cols``, and is readable by any Parquet reader.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_cols: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._split_by = list(partition_cols)

    def append(self, batch_id: int, rows: DataFrame) -> None:
        self._folder(batch_id).publish(rows.write.partitionBy(self._split_by).parquet)

    def replace(self, batch_id: int, rows: DataFrame, source: str) -> None:
        """Overwrite a batch and record ``source`` as its input identifier."""
        self._folder(batch_id).replace(
            rows.write.partitionBy(self._split_by).parquet, source
        )

    def source(self, batch_id: int) -> str | None:
        return self._folder(batch_id).source()

    def has(self, batch_id: int) -> bool:
        return self._folder(batch_id).exists()

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those with a batch ID less than ``before``."""
        if not any(
            name.startswith("batch=")
            for name in Folder(self._spark, self._path).names()
        ):
            return self._spark.createDataFrame([], self._schema).limit(0)
        rows = self._spark.read.schema(f"{self._schema}, batch bigint").parquet(
            self._path
        )
        return (rows if before is None else rows.filter(F.col("batch") < before)).drop(
            "batch"
        )

    def _folder(self, batch_id: int) -> Folder:
        return Folder(self._spark, f"{self._path}/batch={batch_id}")


class _Commit(NamedTuple):
    number: str
    kind: str
    load: str


class KeyedTable:
    """A merge-on-read table with one row per key, maintained by upserts.

    An upsert writes a patch containing only the affected keys. After ``patches`` such commits, the next
    upsert compacts the table into a full snapshot, which limits how many patches a reader has to merge.
    An instance sees only the loads committed before it was created, plus its own.
    """

    def __init__(
        self, spark: SparkSession, path: str, key_cols: Sequence[str], patches: int = 8
    ):
        self._spark = spark
        self._path = path
        self._keys = list(key_cols)
        self._patches = patches
        self._writes = [
            _Commit(*name.split("-", 2))
            for name in Folder(spark, path).names()
            if name[0].isdigit()
        ]

    def loads(self) -> list[str]:
        """Return the names of the committed loads, oldest first."""
        return [unquote(commit.load) for commit in self._writes]

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current table, or its version just before the named load."""
        return self._read(
            self._writes[: self.loads().index(before)] if before else self._writes
        )

    def read_first(self) -> DataFrame:
        """Read the table as of its first load."""
        return self._read(self._writes[:1])

    def upsert(
        self,
        load_name: str,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Upsert a load with one row per key, skipping it if it is already committed.

        ``merge_fn`` reduces the incoming rows and the existing rows with matching keys to one row per key.
        By default, incoming rows replace existing ones.
        """
        if load_name in self.loads():
            return
        commits = self._writes
        kind = (
            "patch"
            if commits and len(_commits_since_last_snapshot(commits)) <= self._patches
            else "whole"
        )
        if commits:
            existing_df = self._read(commits)
            rows = checkpoint(rows)
            merged_df = (
                merge_fn(self._among(existing_df, rows, "left_semi").unionByName(rows))
                if merge_fn
                else rows
            )
            rows = (
                merged_df
                if kind == "patch"
                else self._among(existing_df, rows, "left_anti").unionByName(merged_df)
            )
        commit = _Commit(f"{len(commits):010d}", kind, quote(load_name, safe=""))
        Folder(self._spark, self._folder(commit)).publish(rows.write.parquet)
        commits.append(commit)

    def _folder(self, commit: _Commit) -> str:
        return f"{self._path}/{'-'.join(commit)}"

    def _read(self, commits: Sequence[_Commit]) -> DataFrame:
        if not commits:
            raise FileNotFoundError(f"nothing has been stored in {self._path}")
        snapshot_path, *patch_paths = map(
            self._folder, _commits_since_last_snapshot(commits)
        )
        snapshot_df = self._spark.read.parquet(snapshot_path)
        if not patch_paths:
            return snapshot_df
        reader = self._spark.read.schema(snapshot_df.schema)
        patches = [
            reader.parquet(path).withColumn("_age", F.lit(age))
            for age, path in enumerate(reversed(patch_paths))
        ]
        updates_df = reduce(DataFrame.union, patches)
        latest_df = (
            first_per_key(updates_df, self._keys, ["_age"])
            if len(patches) > 1
            else updates_df
        )
        return self._among(snapshot_df, updates_df, "left_anti").unionByName(
            latest_df.drop("_age")
        )

    def _among(self, rows: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        """Perform a null-safe semi or anti join on the key columns."""
        join_condition = [
            F.col(f"rows.{key}").eqNullSafe(F.col(f"others.{key}"))
            for key in self._keys
        ]
        return rows.alias("rows").join(
            other_df.select(*self._keys).alias("others"), join_condition, how
        )


def _commits_since_last_snapshot(commits: Sequence[_Commit]) -> Sequence[_Commit]:
    return commits[
        max(index for index, commit in enumerate(commits) if commit.kind == "whole") :
    ]
