"""Materialize intermediate results so that they are computed once and survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeknit.sources.folders import ScratchDirectory, get_session_checkpoint_dir

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Scratch directories of the current thread's job. The library never deletes anything else.
_job_folders: ContextVar[list[ScratchDirectory] | None] = ContextVar(
    "job_folders", default=None
)


def optimizer_barrier(value: Column) -> Column:
    """Wrap an expression so that the optimizer does not inline it. The value is unchanged.

    During predicate pushdown, Spark inlines a column's full expression at every reference to that column,
    which can mean parsing a rounded coordinate dozens of times. It skips expressions that it considers
    non-deterministic, so this adds a non-deterministic branch that is never taken.
    """
    return F.coalesce(value, F.when(F.spark_partition_id() < 0, F.lit(None)))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame that is read by several branches of a plan or is non-deterministic."""
    get_session_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def create_scratch_folder(rows: DataFrame) -> ScratchDirectory:
    """Create a scratch directory for ``rows``, deleted when the current job ends or, outside a job, on application exit."""
    folder = ScratchDirectory(rows.sparkSession)
    tracked_folders = _job_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    return folder


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared directory.

    Unlike a checkpoint, the table has accurate size statistics and supports column pruning. Iterative algorithms
    use it because checkpoints inherit size estimates, which compound with every join and iteration.
    """
    return scratch_table_with_size(rows)[0]


def scratch_table_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Write a :func:`scratch_table` and return it with its total file size in bytes."""
    folder = create_scratch_folder(rows)
    rows.write.mode("append").parquet(folder.path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(folder.path),
        folder.size_in_bytes(),
    )


@contextmanager
def removing_scratch_tables() -> Iterator[None]:
    """On exit, delete the scratch tables this thread wrote within the context. Write out results before exiting.

    Checkpoints are not tracked, because Spark's own cleaner removes them.
    """
    with _scratch_folder_scope() as folders, _track_scratch_folders(folders):
        yield


@contextmanager
def removing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Within the context, have Spark delete shuffle files when each query ends instead of at garbage collection.

    Intended for queries that run once and are written out. An explicit session setting is left unchanged.
    """
    is_unset = spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
    if is_unset:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def stores_result[**P](operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a multi-step operator to materialize its result as a scratch table and delete its intermediate ones."""

    @wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with _scratch_folder_scope() as folders:
            with _track_scratch_folders(folders):
                result = operator(*args, **kwargs)
            return scratch_table(result)

    return wrapper


@contextmanager
def _track_scratch_folders(folders: list[ScratchDirectory]) -> Iterator[None]:
    token = _job_folders.set(folders)
    try:
        yield
    finally:
        _job_folders.reset(token)


@contextmanager
def _scratch_folder_scope() -> Iterator[list[ScratchDirectory]]:
    folders = []
    try:
        yield folders
    finally:
        for folder in folders:
            folder.remove()
