"""Store a corpus as a single stream of token ids, in entropy-coded blocks that can be decoded in parallel.

The output directory holds two Parquet tables. Each row of ``frames`` contains whole documents totalling about
``FRAME_IDS`` ids: their ``doc_ids`` and ``lengths``, one ``frequencies`` table, and the :mod:`rans` ``blocks``
encoded with it. A frame is located by its ``offset`` within a partition (``part``), and ``parts`` records where each
partition starts in the stream. Using one frequency table per frame means the corpus is tokenized only once and the
raw ids are never stored or shuffled.
"""

from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeknit.llm import rans
from placeknit.llm.batches import binary_array, list_array, slice_by_text_bytes
from placeknit.llm.documents import frugal_settings, sanitized_text
from placeknit.llm.token_ids import TextEncoder
from placeknit.sources.folders import Folder

FRAME_IDS = 3 * 2**19
SLICE_BYTES = 2**20

_FRAME_SCHEMA = (
    "offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "frequencies binary, blocks array<binary>"
)
# Rows are megabytes in size and already compressed, so use small row groups and check their size after every row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    order: Sequence[str | Column] = ("doc_id",),
) -> None:
    """Tokenize each row's text, append ``end_id``, and atomically write the ids to the new directory ``path``.

    Rows are sorted ascending by ``order``, nulls first, with ties broken by a hash of the text. An empty ``order``
    keeps the input order and avoids the shuffle. A null or empty text encodes to just ``end_id``. Rows with a null
    or duplicate ``doc_id`` are written like any other. Texts are never truncated, other columns are ignored, and
    empty input produces files with no documents.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, path)
    if folder.exists():
        raise FileExistsError(f"{folder.path} exists")
    columns = F.col("doc_id").cast("long"), sanitized_text()
    texts = docs.select(*columns)
    if order:
        # The input partition id is the final tie-breaker, so even identical rows can be split across partitions.
        keyed = docs.select(
            F.struct(*order).alias("key"),
            *columns,
            F.spark_partition_id().alias("origin"),
        )
        sort_keys = [F.col("key")[name] for name in keyed.schema["key"].dataType.names]
        texts = keyed.orderBy(*sort_keys, F.xxhash64("text"), "origin").select(
            "doc_id", "text"
        )
    encoder = TextEncoder(spark, tokenizer_file)
    frames = texts.mapInArrow(partial(_encode_frames, encoder, end_id), _FRAME_SCHEMA)

    def write(staging_dir: str) -> None:
        frames.withColumn("part", F.spark_partition_id()).write.options(
            **_PARQUET_OPTIONS
        ).parquet(f"{staging_dir}/frames")
        # One row per task of the write above.
        parts = (
            _read_frames(spark, staging_dir)
            .groupBy("part")
            .agg(F.sum("n_tokens").alias("n_tokens"))
        )
        start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
        parts.select("part", start.alias("part_start")).write.parquet(
            f"{staging_dir}/parts"
        )

    with closing(encoder), frugal_settings(spark):
        folder.publish(write)


def read_token_files(
    spark: SparkSession, path: str, start: int = 0, stop: int = 2**63 - 1
) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``ids`` for the documents that begin at a stream offset in ``[start, stop)``.

    ``ids`` holds little-endian unsigned 32-bit integers, including the end id. Corrupt blocks fail the read.
    """
    parts = spark.read.schema("part int, part_start bigint").parquet(f"{path}/parts")
    frames = _read_frames(spark, path).join(F.broadcast(parts), "part")
    frames = frames.withColumn("offset", F.col("part_start") + F.col("offset"))
    overlapping = frames.filter(
        (F.col("offset") < stop) & (F.col("offset") + F.col("n_tokens") > start)
    )
    return overlapping.mapInArrow(
        partial(_decode_frames, start, stop), "doc_id bigint, start bigint, ids binary"
    )


def build_token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Decode all frames and return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    n_tokens = (F.length("ids") / rans.ID.itemsize).cast("long")
    documents = read_token_files(spark, path)
    return documents.select(
        "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def _read_frames(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_FRAME_SCHEMA}, part int").parquet(f"{path}/frames")


def _encode_frames(
    encoder: TextEncoder, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending, offset, position = [], 0, 0
    for batch in slice_by_text_bytes(batches, SLICE_BYTES):
        ids, bounds = encoder.encode(batch["text"])
        ids = ids.astype(
            np.promote_types(ids.dtype, np.min_scalar_type(end_id)), copy=False
        )
        pending.append(
            (
                batch["doc_id"].to_pylist(),
                np.diff(bounds) + 1,
                np.insert(ids, bounds[1:], end_id),
            )
        )
        position += len(ids) + batch.num_rows
        if position - offset >= FRAME_IDS:
            yield _build_frame(offset, *zip(*pending))
            pending, offset = [], position
    if pending:
        yield _build_frame(offset, *zip(*pending))


def _build_frame(
    offset: int,
    doc_ids: Sequence[list],
    lengths: Sequence[np.ndarray],
    ids: Sequence[np.ndarray],
) -> pa.RecordBatch:
    doc_ids = pa.array(chain(*doc_ids), pa.int64())
    lengths = np.concatenate(lengths)
    ids = np.concatenate(ids)
    frequency_table = rans.build_frequency_table(ids)
    list_offsets = np.array([0, len(lengths)])
    return pa.record_batch(
        {
            "offset": [offset],
            "n_tokens": [len(ids)],
            "doc_ids": list_array(list_offsets, doc_ids),
            "lengths": list_array(list_offsets, lengths),
            "frequencies": [frequency_table],
            "blocks": [rans.encode(frequency_table, ids)],
        }
    )


def _decode_frames(
    start: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for frame in (frame for batch in batches for frame in batch.to_struct_array()):
        offset = frame["offset"].as_py()
        bounds = np.append(0, np.cumsum(frame["lengths"].values.to_numpy()))
        first, last = np.searchsorted(offset + bounds[:-1], [start, stop])
        if first < last:
            ids = rans.decode(
                frame["frequencies"].as_py(),
                frame["blocks"].as_py(),
                bounds[first],
                bounds[last],
            )
            byte_offsets = (bounds[first : last + 1] - bounds[first]) * rans.ID.itemsize
            yield pa.record_batch(
                {
                    "doc_id": frame["doc_ids"].values[first:last],
                    "start": offset + bounds[first:last],
                    "ids": binary_array(byte_offsets, ids).cast(pa.binary()),
                }
            )
