"""Find record boundaries in CSV files that are read in splits and may contain multiline values.

If no value contains a line break, a line count per split is enough and only built-in expressions are needed.

Otherwise a task cannot know whether its split starts inside quotes. An extra pass computes each split's final quote
state and the number of records that start in it, for both possible initial states. Chaining these small summaries
gives every split its actual initial state and record offset, and a final pass assigns each line its record number.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeknit.operators.joins import look_up
from placeknit.operators.lineage import scratch_table

# Possessive quantifiers keep matching linear and avoid stack overflows on long records.
QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
# An opening quote is only recognized at the start of a field. Text after the closing quote is part of the value.
LENIENT_FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+'
_ENDS_IN_QUOTES_PATTERN = rf'\A(?:{LENIENT_FIELD_PATTERN},)*+"{QUOTED_TEXT_PATTERN}\z'


def read_text_lines(spark: SparkSession, path: str, line_sep: str) -> DataFrame:
    """Read each ``line``, delimited by the character ``line_sep``, with its ``file`` and split ``start`` offset."""
    lines_df = spark.read.text(path, lineSep=line_sep)
    return lines_df.select(
        "value", "_metadata.file_path", "_metadata.file_block_start"
    ).toDF("line", "file", "start")


def assign_record_numbers(lines_df: DataFrame) -> DataFrame:
    """Assign a ``record`` number to each line from :func:`read_text_lines`.

    Records are numbered from 1 across all files, ordered by file name. Each file's header gets a unique negative
    number. Blank lines between records are dropped. ``piece`` is null for a single-line record, and otherwise is
    the sort key for the lines within a record.
    """
    line = F.col("line")
    has_quote = line.contains('"')
    flagged_df = lines_df.withColumns(
        {
            "split": F.xxhash64("file", "start"),
            "is_blank": F.btrim(line, F.lit(" \t\r")) == "",
            # Whether the line ends inside quotes when it starts outside them (opens) or inside them (stays_open).
            "opens": has_quote & line.rlike(_ENDS_IN_QUOTES_PATTERN),
            "stays_open": ~has_quote
            | F.concat(F.lit('"'), line).rlike(_ENDS_IN_QUOTES_PATTERN),
        }
    )
    # Both passes read the same splits in the same tasks, so a line gets the same ``place`` ID in each.
    non_blank_df = flagged_df.filter(~F.col("is_blank")).withColumn(
        "place", F.monotonically_increasing_id()
    )
    split_aggs = (
        F.min("place").alias("first"),
        F.count("*").alias("n_lines"),
        F.bool_or("opens").alias("opens"),
    )
    splits_df = scratch_table(
        non_blank_df.groupBy("file", "start", "split").agg(*split_aggs)
    )
    return (
        _number_single_line_records(non_blank_df, splits_df)
        if splits_df.filter("opens").isEmpty()
        else _number_multiline_records(flagged_df)
    )


def _number_single_line_records(
    non_blank_df: DataFrame, splits_df: DataFrame
) -> DataFrame:
    """Number records using per-split line counts. The windows process only one row per split."""
    file_line_offset = F.sum("n_lines").over(
        Window.partitionBy("file").orderBy("start")
    ) - F.col("n_lines")
    splits_df = splits_df.withColumn("has_header", file_line_offset == 0)
    window = Window.orderBy("file", "start")
    file_number = F.count_if("has_header").over(window)
    line_offset = F.sum("n_lines").over(window) - F.col("n_lines")
    offsets_df = splits_df.select(
        "split",
        F.when(F.col("has_header"), F.col("first")).alias("header_place"),
        file_number.alias("file_no"),
        (line_offset - file_number + 1 - F.col("first")).alias("shift"),
    )
    line_id = F.col("place")
    record_number = F.when(
        line_id == F.col("header_place"), -F.col("file_no")
    ).otherwise(line_id + F.col("shift"))
    joined_df = look_up(
        non_blank_df.select("split", "place", "line"), offsets_df, ["split"]
    )
    return joined_df.select(
        "line", record_number.alias("record"), F.lit(None).cast("long").alias("piece")
    )


def _number_multiline_records(flagged_df: DataFrame) -> DataFrame:
    schema = "file string, start bigint, split bigint, outcomes array<array<bigint>>"
    splits = sorted(
        flagged_df.drop("line").mapInArrow(_summarize_splits, schema).collect()
    )

    initial_states, record_offset = {}, 0
    for file_number, (file, file_splits) in enumerate(
        groupby(splits, itemgetter(0)), 1
    ):
        in_quotes, records_started = 0, 0
        for split in file_splits:
            initial_states[split.split] = (
                in_quotes,
                records_started,
                record_offset,
                -file_number,
            )
            in_quotes, record_count = split.outcomes[in_quotes]
            records_started += record_count
        if in_quotes:
            raise ValueError(f"{file} ends inside a quoted value")
        record_offset += max(records_started - 1, 0)

    number_lines = partial(
        _number_lines, flagged_df.sparkSession.sparkContext.broadcast(initial_states)
    )
    return flagged_df.drop("file").mapInArrow(
        number_lines, "line string, record bigint, piece bigint"
    )


def _summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's final quote state and count of record starts, when starting outside and inside quotes."""
    for _, chunks in _group_by_split(batches):
        outcomes = [(0, 0), (1, 0)]
        for chunk in chunks:
            for initial_state, (in_quotes, record_count) in enumerate(outcomes):
                quote_states, is_record_start = _scan_quote_state(chunk, in_quotes)
                outcomes[initial_state] = int(quote_states[-1]), record_count + int(
                    is_record_start.sum()
                )
        yield chunk.select(["file", "start", "split"])[:1].append_column(
            "outcomes", pa.array([outcomes])
        )


def _number_lines(
    entries: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split_id, chunks in _group_by_split(batches):
        (in_quotes, records_started, record_offset, header_number), line_offset = (
            entries.value[split_id],
            0,
        )
        for chunk in chunks:
            quote_states, is_record_start = _scan_quote_state(chunk, in_quotes)
            index_in_file = records_started + np.cumsum(is_record_start) - 1
            # A split of n bytes has at most n + 1 lines, so this key increases monotonically within a file.
            sort_key = (
                2 * chunk["start"].to_numpy() + line_offset + np.arange(chunk.num_rows)
            )
            columns = {
                "line": chunk["line"],
                "record": np.where(
                    index_in_file == 0, header_number, record_offset + index_in_file
                ),
                "piece": pa.array(
                    sort_key, mask=~(quote_states[:-1] | quote_states[1:])
                ),
            }
            yield pa.record_batch(columns).filter(is_record_start | quote_states[:-1])
            in_quotes = quote_states[-1]
            records_started = index_in_file[-1] + 1
            line_offset = line_offset + chunk.num_rows


def _scan_quote_state(
    lines: pa.RecordBatch, in_quotes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the in-quotes state before each line and after the last, and a mask of lines that start a record."""
    opens, stays_open = (
        np.append(bool(in_quotes), lines[name]) for name in ("opens", "stays_open")
    )
    # Each line either resets the state to a fixed value, toggles it, or leaves it unchanged.
    last_reset = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(opens)), 0)
    )
    toggle_parity = np.logical_xor.accumulate(opens & ~stays_open)
    quote_states = opens[last_reset] ^ toggle_parity[last_reset] ^ toggle_parity
    return quote_states, ~quote_states[:-1] & ~np.asarray(lines["is_blank"])


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    def iter_chunks() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            boundaries = np.flatnonzero(np.diff(batch["split"].to_numpy())) + 1
            yield from (
                batch[start:stop]
                for start, stop in pairwise([0, *boundaries, batch.num_rows])
            )

    return groupby(iter_chunks(), lambda chunk: chunk["split"][0].as_py())
