"""A persisted lookup table that maps reported name and address variants to customer ids."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeknit.operators.cascade import BEST_MATCH_COLUMNS, link
from placeknit.operators.cleaning import MATCH_FIELDS, clean_locations
from placeknit.operators.lineage import scratch_table
from placeknit.roles import INCOMING_COLUMNS
from placeknit.sources.stored import KeyedTable

_KEY = ("zip", "match_key")


class Crosswalk:
    """Maps each matched ZIP and match key to the customer of its most recently observed row."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _KEY)

    def loads(self) -> list[str]:
        return self._table.loads()

    def add(self, loads: Mapping[str, DataFrame], candidates: DataFrame) -> None:
        """Link named loads of reported locations and upsert their matches into the table.

        Loads that were already applied are skipped by name, so redeliveries and restarts never double-count rows.
        """
        candidates = scratch_table(
            candidates.select(*BEST_MATCH_COLUMNS, *MATCH_FIELDS)
        )
        for load_name, incoming in loads.items():
            if load_name not in self.loads():
                cleaned = clean_locations(
                    incoming, INCOMING_COLUMNS, ["row_id", "observed_at"]
                )
                matches = link(
                    cleaned.select("row_id", "observed_at", *MATCH_FIELDS), candidates
                ).filter("is_matched")
                entries = matches.withColumnsRenamed(
                    {"row_id": "last_row_id", "observed_at": "last_seen"}
                )
                self._table.upsert(
                    load_name, _latest(entries.withColumn("n_rows", F.lit(1))), _latest
                )

    def read(self) -> DataFrame:
        return self._table.read()


def _latest(entries: DataFrame) -> DataFrame:
    entry = F.struct("customer_id", "match_score", "last_row_id", "last_seen")
    merged = entries.groupBy(*_KEY).agg(
        F.max_by(entry, F.struct("last_seen", "last_row_id")).alias("latest"),
        F.sum("n_rows").alias("n_rows"),
    )
    return merged.select(*_KEY, "latest.*", "n_rows")
