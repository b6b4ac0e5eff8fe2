"""Persist intermediate tables across driver restarts, so an interrupted job resumes from its last completed step."""

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from placeknit.operators.lineage import removing_scratch_tables
from placeknit.sources.folders import (
    Folder,
    ScratchDirectory,
    get_persistent_checkpoint_dir,
)
from placeknit.sources.loads import fingerprint

logger = logging.getLogger(__name__)

_USED_UP = "_USED_UP"


def fingerprint_files(spark: SparkSession, *paths: str) -> str:
    """Hash the path, size and modification time of every file under ``paths``, without reading file contents."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return fingerprint(files_df.select("path", "length", "modificationTime"))


class JobCheckpoint:
    """Checkpoints a job's steps. ``dependencies`` must identify all their inputs. Concurrent runs are not supported.

    Each step is committed to ``spark.checkpoint.dir`` by a rename. A run deletes only the checkpoints it wrote.
    """

    def __init__(self, spark: SparkSession, job_name: str, *dependencies: object):
        self._spark = spark
        self._name = (
            f"{job_name}-{hashlib.sha256(repr(dependencies).encode()).hexdigest()[:32]}"
        )
        self._folders: dict[str, Folder] = {}
        root = get_persistent_checkpoint_dir(spark)
        for name in Folder(spark, root).names():
            if (
                name.startswith(self._name)
                and _USED_UP
                not in (step_dir := Folder(spark, f"{root}/{name}")).names()
            ):
                self._folders[
                    name.removeprefix(f"{self._name}-").rpartition("-")[0]
                ] = step_dir

    def table(self, step: str, compute_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return a step's checkpointed result, computing it only if no attempt has completed it."""
        if step in self._folders:
            logger.info("Going on from %s", self._folders[step].path)
            return self._spark.read.parquet(self._folders[step].path)
        with removing_scratch_tables():
            df = compute_fn()
            step_dir = ScratchDirectory(self._spark)
            df.write.mode("append").parquet(step_dir.path)
        step_dir.keep_as(f"{self._name}-{step}")
        self._folders[step] = step_dir
        return self._spark.read.schema(df.schema).parquet(step_dir.path)

    def release(self, keep: str | None = None) -> None:
        """Delete all step checkpoints except ``keep``. Those from earlier attempts are only marked as obsolete."""
        for step in [step for step in self._folders if step != keep]:
            if isinstance(step_dir := self._folders.pop(step), ScratchDirectory):
                step_dir.remove()
            else:
                step_dir.add_mark(_USED_UP)
                logger.info("%s is no longer needed", step_dir.path)
