"""Streaming record linkage for incoming locations."""

from dataclasses import replace
from datetime import timedelta
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeknit.functions.times import to_micros, period_number, utc_day
from placeknit.operators.cascade import (
    MATCH_COLUMNS,
    STANDARD_TIERS,
    BEST_MATCH_COLUMNS,
    link,
)
from placeknit.operators.cleaning import MATCH_FIELDS, clean_locations
from placeknit.operators.lineage import checkpoint, scratch_table
from placeknit.operators.ranking import first_per_key
from placeknit.operators.reporting import (
    match_rate,
    tier_count_rollup_aggs,
    tier_count_aggs,
)
from placeknit.operators.similarity_join import (
    PairCondition,
    similar_pairs,
    tier_number,
)
from placeknit.operators.spellings import is_identifiable
from placeknit.roles import INCOMING_COLUMNS, MASTER_COLUMNS
from placeknit.sources.stored import BatchTable, KeyedTable
from placeknit.streaming.runner import MicroBatchJob

_MATCHES_SCHEMA = "row_id bigint, best_match string, match_score double, customer_id bigint, is_matched boolean, match_type string"
_CHANGE_FIELDS = "change_id bigint, customer_id bigint, changed_at timestamp"
_COMPARISON_FIELDS = "moment bigint, zip string, lat double, lon double, name string, match_key string, week bigint"
_PENDING_SCHEMA = f"row_id bigint, {_COMPARISON_FIELDS}"
_CHANGES_SCHEMA = f"{_CHANGE_FIELDS}, {_COMPARISON_FIELDS}"
_PENDING_MATCHES_SCHEMA = (
    f"row_id bigint, {_CHANGE_FIELDS}, match_type string, match_score double"
)
_WEEK = timedelta(weeks=1)


class _LinkageJob(MicroBatchJob):
    """Base class for jobs that link against a static master table, cleaned once and reused across batches."""

    def __init__(self, candidates_df: DataFrame, job_dir: str):
        super().__init__(job_dir)
        self._spark = candidates_df.sparkSession
        self._candidates = scratch_table(
            candidates_df.select(*BEST_MATCH_COLUMNS, *MATCH_FIELDS)
        )

    def _link(self, locations_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        cleaned_df = clean_locations(
            locations_df, INCOMING_COLUMNS, ["row_id", *passthrough_cols]
        )
        return link(
            cleaned_df.select("row_id", *passthrough_cols, *MATCH_FIELDS),
            self._candidates,
        )


class MatchStream(_LinkageJob):
    """Appends the match result for each incoming location to a table."""

    def __init__(self, candidates_df: DataFrame, job_dir: str):
        super().__init__(candidates_df, job_dir)
        self._matches = BatchTable(self._spark, f"{job_dir}/matches", _MATCHES_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._matches.append(
            batch_id, self._link(batch_df).select("row_id", *MATCH_COLUMNS)
        )

    def result(self) -> DataFrame:
        return self._matches.read()


class MatchRateStream(_LinkageJob):
    """Maintains daily match rates per source system. There is no watermark, so late rows update their event date."""

    _KEY = ("observed_day", "source_system")

    def __init__(self, candidates_df: DataFrame, job_dir: str):
        super().__init__(candidates_df, job_dir)
        self._rates = KeyedTable(self._spark, f"{job_dir}/rates", self._KEY)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.filter(F.col("observed_at").isNotNull()).withColumn(
            "observed_day", utc_day(F.col("observed_at"))
        )
        counts_df = (
            self._link(dated_df, *self._KEY).groupBy(*self._KEY).agg(*tier_count_aggs())
        )
        self._rates.upsert(
            f"batch_{batch_id}", counts_df.select("*", match_rate()), self._add_up
        )

    def result(self) -> DataFrame:
        return self._rates.read()

    def _add_up(self, counts_df: DataFrame) -> DataFrame:
        return (
            counts_df.groupBy(*self._KEY)
            .agg(*tier_count_rollup_aggs())
            .select("*", match_rate())
        )


class PendingMatchStream(_LinkageJob):
    """Buffers unmatched locations and emits each master change that matches one within ``wait`` after its observation.

    Build the input with :meth:`combine`. Either side may arrive first or arbitrarily late, so both are
    stored in tables rather than in stream-stream join state, which would need a watermark. The
    tables are partitioned by week, and each batch reads only the partitions that could contain a match.
    """

    def __init__(
        self,
        candidates_df: DataFrame,
        job_dir: str,
        wait: timedelta = timedelta(hours=168),
    ):
        super().__init__(candidates_df, job_dir)
        self._wait = to_micros(wait)
        self._pending = BatchTable(
            self._spark, f"{job_dir}/pending", _PENDING_SCHEMA, ["week"]
        )
        self._changes = BatchTable(
            self._spark, f"{job_dir}/changes", _CHANGES_SCHEMA, ["week"]
        )
        self._fits = BatchTable(self._spark, f"{job_dir}/fits", _PENDING_MATCHES_SCHEMA)

    @staticmethod
    def combine(locations_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Union the two streams so that a single checkpoint tracks the progress of both."""
        return locations_df.select(F.struct("*").alias("location")).unionByName(
            changes_df.select(F.struct("*").alias("change")), allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        old_pending_df = self._pending.read(before=batch_id)
        old_changes_df = self._changes.read(before=batch_id)
        new_pending_df = self._unmatched(batch_df)
        new_changes_df = self._first_deliveries(batch_df, old_changes_df)
        self._pending.append(batch_id, new_pending_df)
        self._changes.append(batch_id, new_changes_df)

        # Join new pending rows to all changes and old pending rows to new changes only, so no match is emitted twice.
        old_pending_df = _prune_week_partitions(
            old_pending_df, new_changes_df, self._wait, 0
        )
        all_changes_df = _prune_week_partitions(
            old_changes_df, new_pending_df, 0, self._wait
        ).unionByName(new_changes_df)
        within_window = PairCondition(
            ("moment",), ("moment",), partial(_is_within_wait_window, self._wait)
        )
        tiers = [
            replace(tier, block=(*tier.block, "for_new_rows"), condition=within_window)
            for tier in STANDARD_TIERS
        ]
        change_cols = ["change_id", "customer_id", "changed_at"]
        pairs_df = similar_pairs(
            _union_with_new_row_flag(new_pending_df, old_pending_df),
            _union_with_new_row_flag(all_changes_df, new_changes_df),
            tiers,
            change_cols,
        )
        pairs_df = pairs_df.select("row_id", *change_cols, "match_type", "match_score")
        self._fits.append(
            batch_id,
            first_per_key(pairs_df, ["row_id", "change_id"], [tier_number(tiers)]),
        )

    def result(self) -> DataFrame:
        return self._fits.read()

    def _unmatched(self, batch_df: DataFrame) -> DataFrame:
        locations_df = batch_df.select("location.*").filter(
            F.col("observed_at").isNotNull()
        )
        unmatched_df = self._link(locations_df, "observed_at").filter(
            ~F.col("is_matched") & is_identifiable()
        )
        return checkpoint(
            unmatched_df.select(
                "row_id", *_build_time_columns("observed_at"), *MATCH_FIELDS
            )
        )

    @staticmethod
    def _first_deliveries(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        changes_df = (
            batch_df.select("change.*")
            .filter(~F.col("is_deleted"))
            .dropDuplicates(["change_id"])
        )
        passthrough_cols = [
            "change_id",
            "customer_id",
            "changed_at",
            *_build_time_columns("changed_at"),
        ]
        cleaned_df = clean_locations(
            changes_df, MASTER_COLUMNS, passthrough_cols
        ).filter(is_identifiable())
        cleaned_df = checkpoint(cleaned_df.select(*existing_df.columns))
        # A redelivered change keeps its original timestamp, so only its own week partition needs checking.
        return checkpoint(
            cleaned_df.join(
                _prune_week_partitions(existing_df, cleaned_df, 0, 0),
                "change_id",
                "left_anti",
            )
        )


def _build_time_columns(timestamp_col: str) -> tuple[Column, Column]:
    return F.unix_micros(timestamp_col).alias("moment"), period_number(
        F.col(timestamp_col), _WEEK
    ).alias("week")


def _prune_week_partitions(
    existing_df: DataFrame, incoming_df: DataFrame, lookback: int, lookahead: int
) -> DataFrame:
    """Keep the week partitions from ``lookback`` microseconds before to ``lookahead`` after any incoming event."""
    first_week, last_week = (
        period_number(F.timestamp_micros(F.col("moment") + offset), _WEEK)
        for offset in (-lookback, lookahead)
    )
    weeks = (
        incoming_df.select(F.explode(F.sequence(first_week, last_week)))
        .distinct()
        .collect()
    )
    return existing_df.filter(F.col("week").isin([week for (week,) in weeks]))


def _union_with_new_row_flag(
    for_new_rows_df: DataFrame, for_old_rows_df: DataFrame
) -> DataFrame:
    return for_new_rows_df.withColumn("for_new_rows", F.lit(True)).unionByName(
        for_old_rows_df.withColumn("for_new_rows", F.lit(False))
    )


def _is_within_wait_window(
    wait: int, observed: np.ndarray, changed: np.ndarray
) -> np.ndarray:
    return (observed <= changed) & (changed <= observed + wait)
