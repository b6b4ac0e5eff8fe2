"""Lossless reading and writing of CSV files with a header and RFC 4180 quoting."""

import csv
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placeknit.operators.lineage import optimizer_barrier, scratch_table
from placeknit.sources.csv_records import (
    LENIENT_FIELD_PATTERN,
    QUOTED_TEXT_PATTERN,
    assign_record_numbers,
    read_text_lines,
)
from placeknit.sources.folders import Folder

# Null markers commonly written by spreadsheets, databases and DataFrame libraries.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# By default Spark escapes with a backslash, trims whitespace on write and drops microseconds.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}

_FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|(?!")[^,\r\n]*+)'
# Maximum lines (including leading blank lines) and characters per line to scan for the header.
_HEADER_LINES, _HEADER_CHARS = 100, 2**20

# Returns the materialized result of a named step, computing it first if needed.
Store = Callable[[str, Callable[[], DataFrame]], DataFrame]


def is_well_formed(record: Column) -> Column:
    """Check whether a record's quoting is valid. Spark's own parser silently repairs malformed quoting."""
    return record.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")


def split_fields(record: Column, field_pattern: str = _FIELD_PATTERN) -> Column:
    """Split a well-formed record into fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({field_pattern})"), 1
    )


def unquote(field: Column) -> Column:
    inner = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), inner).otherwise(field)


def null_if_missing(text: Column) -> Column:
    return F.when(~text.isin(*MISSING_TOKENS), text)


class CsvFiles:
    """Reader for a CSV file or a directory of files with identical headers. LF and CRLF endings may be mixed.

    If the header ends with a bare CR, all lines must. Large files are read in parallel, even if they contain
    multiline values. Embedded line breaks are preserved exactly.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        try:
            self._read_header(spark, "\n")
        except csv.Error:
            self._read_header(spark, "\r")
        name_counts = Counter(name.lower() for name in self._header)
        self.columns = [
            (
                name
                if name and name_counts[name.lower()] == 1
                else f"{name or '_c'}{index}"
            )
            for index, name in enumerate(self._header)
        ]

    def read(
        self,
        position: str | None = None,
        store: Store = lambda _, step: scratch_table(step()),
    ) -> DataFrame:
        """Parse all records once, as strings to preserve leading zeros in ZIPs, mapping ``MISSING_TOKENS`` to null.

        ``position`` names an extra column of 1-based row numbers, ordered by file name and line. Blank lines
        are skipped. Short records are padded with nulls; a record with too many fields raises an error.
        """
        is_multiline = F.col("piece").isNotNull()
        line = F.col("line")

        def parse_lines() -> DataFrame:
            fragment = F.when(is_multiline, line).alias("line")
            return self._parsed(
                assign_record_numbers(self._lines),
                F.when(~is_multiline, line),
                "piece",
                fragment,
            )

        def parse_multiline_records() -> DataFrame:
            fragments = F.sort_array(F.collect_list(F.struct("piece", "line"))).alias(
                "pieces"
            )
            multiline_records = (
                parsed_lines.filter(is_multiline).groupBy("record").agg(fragments)
            )
            return self._parsed(
                multiline_records, F.array_join("pieces.line", self._line_end)
            )

        parsed_lines = store("lines", parse_lines)
        records = parsed_lines.filter(~is_multiline).drop("piece", "line")
        if not parsed_lines.filter(is_multiline).isEmpty():
            records = records.union(store("long_records", parse_multiline_records))
        values = (
            F.col(f"value{index}").alias(name)
            for index, name in enumerate(self.columns)
        )
        position_columns = [F.col("record").alias(position)] if position else []
        return records.filter(F.col("record") > 0).select(*values, *position_columns)

    def _read_header(self, spark: SparkSession, line_end: str) -> None:
        self._line_end, self._lines = line_end, read_text_lines(
            spark, self._path, line_end
        )
        leading_lines = self._lines.filter(F.col("start") == 0).select(
            F.substring("line", 1, _HEADER_CHARS)
        )
        records = csv.reader(
            line + line_end for (line,) in leading_lines.take(_HEADER_LINES)
        )
        self._header = next(
            (fields for fields in records if ",".join(fields).strip()), []
        )

    def _parsed(
        self, records: DataFrame, text: Column, *extra_columns: str | Column
    ) -> DataFrame:
        def lenient_unquote(field: Column) -> Column:
            inner, rest = (
                F.regexp_extract(field, f'(?s)"({QUOTED_TEXT_PATTERN})"(.*)', group)
                for group in (1, 2)
            )
            unquoted = F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)
            return F.when(field.startswith('"'), unquoted).otherwise(field)

        def raise_parse_error(message: str) -> Column:
            return F.raise_error(F.concat(F.lit(f"{message}: "), trimmed))

        trimmed, fields = F.col("bare"), F.col("fields")
        records = records.withColumn("bare", F.rtrim(text, F.lit("\r")))
        unquoted = F.transform(
            split_fields(trimmed, LENIENT_FIELD_PATTERN), lenient_unquote
        )
        records = records.withColumn(
            "fields",
            F.when(trimmed.contains('"'), unquoted).otherwise(F.split(trimmed, ",")),
        )
        is_header_mismatch = (F.col("record") < 0) & (fields != F.lit(self._header))
        has_extra_fields = F.size(fields) > len(self._header)
        validated = (
            F.when(
                is_header_mismatch,
                raise_parse_error(f"the files of {self._path} have different headers"),
            )
            .when(
                has_extra_fields,
                raise_parse_error(
                    f"a record of {self._path} has more fields than the header"
                ),
            )
            .otherwise(fields)
        )
        values = (
            null_if_missing(F.get(fields, index)).alias(f"value{index}")
            for index in range(len(self._header))
        )
        return records.withColumn("fields", optimizer_barrier(validated)).select(
            "record", *values, *extra_columns
        )


def read_csv(
    spark: SparkSession, path: str, *, position: str | None = None
) -> DataFrame:
    """Read a CSV file or directory using :class:`CsvFiles`."""
    return CsvFiles(spark, path).read(position)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`. Empty strings become null; all other values round-trip unchanged."""
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, lineSep="\n", mode="FAILFAST"
    ).csv(path, schema)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files, each with a header, overwriting any existing output."""
    options = {**_CSV_OPTIONS, "lineSep": "\n", "emptyValue": ""}
    Folder(df.sparkSession, path).replace(df.write.options(**options).csv)
