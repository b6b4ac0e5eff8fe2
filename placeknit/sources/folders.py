"""Directory operations for any file system that Spark can access."""

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

_SOURCE_MARKER_PREFIX = "_SOURCE-"


def get_session_checkpoint_dir(spark: SparkSession) -> str:
    """This session's checkpoint folder, below ``spark.checkpoint.dir``.

    Only a session on a single machine may fall back on a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="placeknit-"))
    return sc.getCheckpointDir()


def get_persistent_checkpoint_dir(spark: SparkSession) -> str:
    """Return the parent of the session checkpoint directory, shared by later sessions with the same setting."""
    return get_session_checkpoint_dir(spark).rsplit("/", 1)[0]


def make_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the session checkpoint directory."""
    return f"{get_session_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


class Folder:
    """A directory path and its Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def hidden_sibling(self, label: str) -> "Folder":
        """Return a unique hidden sibling path, which Spark's readers ignore."""
        parent, name = self.path.rsplit("/", 1)
        return Folder(self._spark, f"{parent}/.{name}.{label}-{uuid.uuid4().hex}")

    def move_to(self, target: "Folder") -> None:
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def publish(self, write_fn: Callable[[str], None]) -> None:
        """Atomically populate this directory using ``write_fn``, unless it already exists.

        Files are written to a staging directory and renamed into place. An existing directory is
        therefore complete, and retrying an interrupted step is idempotent.
        """
        if not self.exists():
            staging_dir = self.hidden_sibling("draft")
            write_fn(staging_dir.path)
            staging_dir.move_to(self)

    def add_mark(self, name: str) -> None:
        """Create an empty marker file in the directory."""
        self._files.create(self._path.suffix(f"/{name}")).close()

    def source(self) -> str | None:
        """Return the input identifier from the directory's source marker, if any."""
        return next(
            (
                name.removeprefix(_SOURCE_MARKER_PREFIX)
                for name in self.names()
                if name.startswith(_SOURCE_MARKER_PREFIX)
            ),
            None,
        )

    def was_made_from(self, source: str) -> bool:
        return self.source() == source

    def reserve_for(self, source: str) -> None:
        """Record a job's input identifier in a source marker, or raise if a different one is already recorded."""
        if (existing_source := self.source()) is None:
            self.add_mark(_SOURCE_MARKER_PREFIX + source)
        elif existing_source != source:
            raise FileExistsError(
                f"{self.path} was begun with other input; use a new folder"
            )

    def replace(
        self, write_fn: Callable[[str], None], source: str | None = None
    ) -> None:
        """Overwrite this directory using ``write_fn``, recording ``source`` as its input identifier if given.

        The previous output stays readable until the new one is complete, and is then kept as a hidden
        sibling. Raises ``FileExistsError`` if the path is non-empty and has no ``_SUCCESS`` marker.
        """
        names = self.names()
        if names and "_SUCCESS" not in names:
            raise FileExistsError(
                f"{self.path} exists and is not the result of an earlier run"
            )
        staging_dir = self.hidden_sibling("draft")
        write_fn(staging_dir.path)
        if source:
            staging_dir.reserve_for(source)
        if self.exists():
            self.move_to(self.hidden_sibling("earlier"))
        staging_dir.move_to(self)


class ScratchDirectory(Folder):
    """A randomly named temporary directory. Only this class supports deletion, as its path is never caller-supplied.

    It is deleted on application exit at the latest, unless persisted with :meth:`keep_as`.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, make_work_path(spark, "scratch"))
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def keep_as(self, prefix: str) -> None:
        """Persist the directory under :func:`get_persistent_checkpoint_dir`, as ``prefix`` plus a random suffix."""
        target = Folder(
            self._spark,
            f"{get_persistent_checkpoint_dir(self._spark)}/{prefix}-{uuid.uuid4().hex}",
        )
        self.move_to(target)
        self._files.cancelDeleteOnExit(self._path)
        self._path, self.path = target._path, target.path

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
