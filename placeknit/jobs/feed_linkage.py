"""Link raw CSV feeds with different layouts to the master in a single restartable run."""

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from urllib.parse import quote

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from placeknit.operators.cascade import (
    ADDRESS_IN_ZIP,
    GEO_CELL,
    MATCH_COLUMNS,
    BEST_MATCH_COLUMNS,
    link,
)
from placeknit.operators.cleaning import clean_locations, geo_cell
from placeknit.operators.lineage import checkpoint
from placeknit.sources.feeds import (
    FEED_COLUMNS,
    MAX_CONCURRENT_WRITES,
    map_to_common_schema,
    validate_feeds,
    distinct_names,
    get_invalid_settings,
    filter_by_feed,
    parse_records,
    select_rejected_records,
    materialize_by_feed,
)
from placeknit.sources.folders import Folder
from placeknit.sources.loads import fingerprint, row_checksum
from placeknit.sources.stored import overwrite_table

logger = logging.getLogger(__name__)

_RESULT_COLUMNS = ("record_id", "feed", *MATCH_COLUMNS)


def report_invalid_feeds(validated_feeds: DataFrame, path: str) -> None:
    """Write and log each invalid feed with the setting that failed validation."""
    for invalid_setting in overwrite_table(
        get_invalid_settings(validated_feeds), path
    ).toLocalIterator():
        logger.warning(
            "Feed %s is invalid: %s is %r; its header is %r", *invalid_setting
        )


def link_feeds(
    feeds: DataFrame, records: DataFrame, candidates: DataFrame, output_path: str
) -> DataFrame:
    """Link each valid feed using its own settings, and return the match columns for all feeds.

    Under ``output_path``, ``invalid_feeds`` lists invalid settings, ``quarantine`` holds malformed records, and
    ``results`` has one folder per feed that also includes the feed's original columns. Each folder stores a fingerprint
    of the settings, records and master it was built from. A rerun skips a feed only if all three are unchanged.
    """
    spark = feeds.sparkSession
    feeds = validate_feeds(feeds)
    report_invalid_feeds(feeds, f"{output_path}/invalid_feeds")
    overwrite_table(
        select_rejected_records(parse_records(records, feeds), "status", "malformed"),
        f"{output_path}/quarantine",
    )

    valid_feeds = _collect_valid_feeds(feeds, records, candidates)
    targets = {
        feed.feed: Folder(spark, result_folder(output_path, feed.feed))
        for feed in valid_feeds
    }
    if pending_feeds := [
        feed
        for feed in valid_feeds
        if not targets[feed.feed].was_made_from(feed.source)
    ]:
        linked = _link_feed_group(pending_feeds, feeds, records, candidates)

        def write_feed_result(feed: Row) -> None:
            names = distinct_names(feed.header, _RESULT_COLUMNS)
            feed_columns = (
                F.col("field_values")[index].alias(name)
                for index, name in enumerate(names)
            )
            result = filter_by_feed(linked, feed.feed).select(
                "record_id", "feed", *feed_columns, *MATCH_COLUMNS
            )
            targets[feed.feed].replace(result.write.parquet, feed.source)

        with ThreadPoolExecutor(MAX_CONCURRENT_WRITES) as executor:
            list(executor.map(write_feed_result, pending_feeds))

    paths = [target.path for target in targets.values()]
    # Linking zero rows with no tiers yields an empty DataFrame with the result schema.
    empty_result = link(
        records.select("record_id", "feed").limit(0), candidates, []
    ).select(*_RESULT_COLUMNS)
    return (
        spark.read.schema(empty_result.schema).parquet(*paths)
        if paths
        else empty_result
    )


def result_folder(output_path: str, feed: str) -> str:
    return f"{output_path}/results/feed-{quote(feed, safe='')}"


def _collect_valid_feeds(
    feeds: DataFrame, records: DataFrame, candidates: DataFrame
) -> list[Row]:
    """Collect one row of settings per valid feed, with a ``source`` fingerprint of every input to its result."""
    master_fingerprint = fingerprint(
        candidates.select(
            *BEST_MATCH_COLUMNS, "zip", "name", "match_key", "exact_lat", "exact_lon"
        )
    )
    checksums = records.groupBy("feed").agg(
        row_checksum("record_id", "record_text").alias("records")
    )
    feed_inputs = (
        feeds.filter(F.size("faults") == 0)
        .join(checksums, "feed", "left")
        .withColumn("master", F.lit(master_fingerprint))
    )
    return feed_inputs.select(
        "feed", "header", "decimals", F.md5(F.to_json(F.struct("*"))).alias("source")
    ).collect()


def _link_feed_group(
    group: Sequence[Row], feeds: DataFrame, records: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Link several feeds in a single join, so the master is shuffled only once.

    Each decimal precision in use gets its own geo tier. A record has null join keys for the tiers that do not
    apply to its feed. The result is materialized by feed, so reading one feed skips the others.
    """
    group_records = records.filter(F.col("feed").isin([feed.feed for feed in group]))
    extra_columns = ["field_values", "decimals", "keep_all", "address_col"]
    mapped = checkpoint(
        map_to_common_schema(parse_records(group_records, feeds), *extra_columns).drop(
            "other_values"
        )
    )
    incoming = clean_locations(
        mapped, FEED_COLUMNS, ["record_id", "feed", *extra_columns], F.col("decimals")
    )

    tiers, cell_columns = [], []
    for decimals in sorted({feed.decimals for feed in group}):
        tiers.append(
            replace(GEO_CELL, block=("zip", f"lat{decimals}", f"lon{decimals}"))
        )
        for axis, rounded in geo_cell(decimals).items():
            candidates = candidates.withColumn(f"{axis}{decimals}", rounded)
            cell_columns.append(
                F.when(F.col("decimals") == decimals, F.col(axis)).alias(
                    f"{axis}{decimals}"
                )
            )
    match_key = F.when(F.col("address_col").isNotNull(), F.col("match_key")).alias(
        "match_key"
    )
    incoming = incoming.withColumnRenamed("record_id", "row_id")
    incoming = incoming.select(
        "row_id",
        "feed",
        "field_values",
        "keep_all",
        "zip",
        "name",
        match_key,
        *cell_columns,
    )
    linked = link(incoming, candidates, [*tiers, ADDRESS_IN_ZIP]).filter(
        F.col("is_matched") | F.col("keep_all")
    )
    return materialize_by_feed(
        linked.withColumnRenamed("row_id", "record_id").select(
            *_RESULT_COLUMNS, "field_values"
        )
    )
