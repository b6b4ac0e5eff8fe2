"""File-to-file job that links a CSV of incoming locations to a CSV of known customers."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from placeknit.operators.cleaning import DEFAULT_DECIMALS
from placeknit.operators.matching import MatchSettings, match_locations
from placeknit.roles import LocationColumns, column
from placeknit.sources.csv_files import CsvFiles, read_written_csv, write_csv
from placeknit.sources.progress import JobCheckpoint, fingerprint_files

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class CsvInput:
    """A CSV file or directory, and its column role mapping.

    If ``has_key`` is set, the column mapped to the ``row`` role must exist in the file and contain unique integers.
    Otherwise it is generated as a row number in file order.
    """

    path: str
    columns: LocationColumns
    has_key: bool = False

    def __post_init__(self) -> None:
        if not self.columns.row:
            raise ValueError(
                "the row role must name the file's key, or the column that is to number its rows"
            )

    def read(
        self, spark: SparkSession, side: str, job_checkpoint: JobCheckpoint
    ) -> DataFrame:
        """Validate the column mapping against the header, and parse the CSV once for all later passes and retries."""

        def checkpoint_step(step: str, parse: Callable[[], DataFrame]) -> DataFrame:
            return job_checkpoint.table(f"{side}_{step}_{version}", parse)

        key = self.columns.row
        files = CsvFiles(spark, self.path)
        (self.columns if self.has_key else replace(self.columns, row=None)).check(
            files.columns, side
        )
        version = fingerprint_files(spark, self.path)
        if self.has_key:
            return files.read(None, checkpoint_step).withColumn(
                key, column(key).cast("bigint")
            )
        if key.lower() in map(str.lower, files.columns):
            raise ValueError(
                f"the {side} file already has a column {key}; declare it as the key or rename it"
            )
        return files.read(key, checkpoint_step)


def link_csv_files(
    spark: SparkSession,
    master: CsvInput,
    incoming: CsvInput,
    output_path: str,
    *,
    lat_long_tolerance: float = DEFAULT_DECIMALS,
    keep_all: bool = False,
    keep_raw: bool = False,
    settings: MatchSettings = MatchSettings(),
    prefix: str = "",
    master_row: str | None = None,
) -> DataFrame:
    """Link the two inputs, overwrite the output CSV, and return the result read back from storage.

    ``lat_long_tolerance`` is truncated to an integer and sets the decimal precision of a geo cell. The match
    count is logged and a preview is printed. Parsed inputs are checkpointed until the result is written, so
    a restarted job only parses inputs that were incomplete or whose files have changed.
    """
    logger.info("Addresses are compared %s", _reach(settings))
    job_checkpoint = JobCheckpoint(spark, "csv_linkage", output_path)
    result = match_locations(
        master.read(spark, "master", job_checkpoint),
        incoming.read(spark, "incoming", job_checkpoint),
        master.columns,
        incoming.columns,
        decimals=int(lat_long_tolerance),
        keep_all=keep_all,
        keep_raw=keep_raw,
        settings=settings,
        prefix=prefix,
        master_row=master_row,
    )
    metrics = Observation()
    match_count = F.count_if(column(prefix + "is_matched"))
    write_csv(
        result.observe(
            metrics, match_count.alias("matched"), F.count("*").alias("written")
        ),
        output_path,
    )
    job_checkpoint.release()
    logger.info(
        "Matched %(matched)d rows; wrote %(written)d rows to %(output)s",
        {**metrics.get, "output": output_path},
    )
    written = read_written_csv(spark, output_path, result.schema)
    preview_result(written, incoming.columns.row).show(truncate=40)
    return written


def _reach(settings: MatchSettings) -> str:
    if settings.zip_order:
        return "ZIP by ZIP with all unmatched rows, and the first hit is kept"
    if settings.cross_zip:
        return "within each ZIP, and then across all ZIPs"
    return "within each ZIP only; for the links of a ZIP-by-ZIP matcher that reaches across ZIPs, choose zip_order"


def preview_result(
    result: DataFrame, key: str = "row_id", count: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``count`` rows of a result, ordered by ``key``."""
    return result.orderBy(column(key)).limit(count)
