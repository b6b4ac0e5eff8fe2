"""Exact byte-pair encoding (BPE) token counts, computed without materializing token ids."""

import struct
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeknit.llm.batches import flatten_to_bytes, slice_by_text_bytes
from placeknit.llm.documents import sanitized_text
from placeknit.llm.fragments import SLICE_BYTES, map_fragments, create_worker_cache
from placeknit.llm.piece_model import SPACE_MARK, read_merge_ranks


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, matching SentencePiece without BOS or EOS tokens.

    Special tokens such as ``<s>`` are treated as plain text. Null and empty texts have zero tokens. Rows are counted
    independently with no shuffle, so null and duplicate ids pass through. Executors do not need the model file.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_merge_ranks(model_file))
    text = F.col("text")
    normalized = F.when(text == "", text).otherwise(
        F.concat(F.lit(" "), F.replace(text, F.lit(SPACE_MARK), F.lit(" ")))
    )
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text())
    texts = texts.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        normalized.alias("text"),
    )
    count_fn = partial(_count_batches, ranks, create_worker_cache(spark))
    return texts.mapInArrow(count_fn, "doc_id bigint, n_bytes bigint, n_tokens bigint")


def count_pieces(ranks: Mapping[str, int], text: str) -> int:
    """Count the BPE tokens in ``text`` as the number of initial symbols minus the number of merges.

    The lowest-ranked pair is merged first, with ties going to the leftmost. Symbols are stored as a linked list of
    start positions. The heap holds ``(rank, start, stop)`` for adjacent pairs, and an entry is stale unless its span
    still contains exactly two symbols.
    """
    size, get_rank = len(text), ranks.get
    count = sum(
        [1 if character in ranks else len(character.encode()) for character in text]
    )
    heap = [
        (rank, left, left + 2)
        for left in range(size - 1)
        if (rank := get_rank(text[left : left + 2])) is not None
    ]
    heapify(heap)
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    while heap:
        _, left, stop = heappop(heap)
        right = next_pos[left]
        if next_pos[right] != stop:
            continue
        # Point the merged right symbol at the end of the list to invalidate heap entries that start at it.
        next_pos[left], prev_pos[stop], next_pos[right] = stop, left, size
        count -= 1
        if left and (rank := get_rank(text[prev_pos[left] : stop])) is not None:
            heappush(heap, (rank, prev_pos[left], stop))
        if stop < size and (rank := get_rank(text[left : next_pos[stop]])) is not None:
            heappush(heap, (rank, left, next_pos[stop]))
    return count


def _count_batches(
    ranks: Broadcast, memo: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def count_fragment_tokens(fragments: list[str]) -> Iterator[bytes]:
        return (
            struct.pack("=I", count_pieces(local_ranks, fragment))
            for fragment in fragments
        )

    local_ranks = ranks.value
    is_unmergeable = _find_unmergeable_byte_pairs(ranks.value)
    for batch in slice_by_text_bytes(batches, SLICE_BYTES):
        data, starts = flatten_to_bytes(batch["text"])
        split_mask = is_unmergeable[np.roll(data, 1).astype(np.uint16) << 8 | data]
        counts, offsets = map_fragments(
            data, starts, split_mask, count_fragment_tokens, memo.value
        )
        prefix_sums = np.append(0, np.cumsum(counts.view(np.uint32), dtype=np.int64))[
            offsets // 4
        ]
        yield batch.select(["doc_id", "n_bytes"]).append_column(
            "n_tokens", pa.array(np.diff(prefix_sums))
        )


def _find_unmergeable_byte_pairs(pieces: Iterable[str]) -> np.ndarray:
    """Return a mask of the byte pairs that are never adjacent within a vocabulary piece or a UTF-8 character."""
    is_unmergeable = np.ones((256, 256), bool)
    is_unmergeable[:, 0x80:0xC0] = False
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        is_unmergeable[pair] = False
    return is_unmergeable.ravel()
