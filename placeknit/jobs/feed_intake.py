"""Ingest unconfigured CSV feeds: infer their layouts and write each one as a typed table."""

from concurrent.futures import ThreadPoolExecutor
from itertools import batched
from urllib.parse import quote

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from placeknit.learning.layouts import infer_layouts, try_cast_text
from placeknit.sources.feeds import (
    MAX_CONCURRENT_WRITES,
    validate_feeds,
    distinct_names,
    filter_by_feed,
    parse_records,
    materialize_by_feed,
)
from placeknit.sources.stored import overwrite_table


def ingest_feeds(
    feeds: DataFrame, records: DataFrame, master: DataFrame, output_path: str
) -> DataFrame:
    """Return :func:`infer_layouts` for all feeds regardless of their settings, using only valid, non-header records.

    Under ``output_path``, ``layouts`` holds that result, and ``tables`` holds one table per feed with ``record_id`` and
    each column cast to its inferred type. The ZIP column stays a string to preserve leading zeros.
    """
    feeds = validate_feeds(feeds)
    is_data_row = (F.col("status") == "ok") & (
        F.col("record_text") != F.col("header_line")
    )
    valid_records = materialize_by_feed(
        parse_records(records, feeds)
        .filter(is_data_row)
        .select("record_id", "feed", "field_values")
    )
    layouts = overwrite_table(
        infer_layouts(feeds, valid_records, master), f"{output_path}/layouts"
    )

    def write_feed_table(feed: Row) -> None:
        names = distinct_names(
            [field.column_name for field in feed.columns], ["record_id"]
        )
        values = (
            try_cast_text(F.col("field_values")[field.column_no - 1], field.stored_as)
            for field in feed.columns
        )
        table = (
            filter_by_feed(valid_records, feed.feed)
            .select("record_id", *values)
            .toDF("record_id", *names)
        )
        overwrite_table(table, typed_table_folder(output_path, feed.feed))

    storage_type = (
        F.when(F.col("inferred_role") == "zip", "string")
        .otherwise(F.col("value_type"))
        .alias("stored_as")
    )
    columns = F.sort_array(
        F.collect_list(F.struct("column_no", "column_name", storage_type))
    ).alias("columns")
    with ThreadPoolExecutor(MAX_CONCURRENT_WRITES) as executor:
        for batch in batched(
            layouts.groupBy("feed").agg(columns).toLocalIterator(),
            MAX_CONCURRENT_WRITES,
        ):
            list(executor.map(write_feed_table, batch))
    return layouts


def typed_table_folder(output_path: str, feed: str) -> str:
    return f"{output_path}/tables/feed-{quote(feed, safe='')}"
