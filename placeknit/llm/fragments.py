"""Cache tokenization results for repeated text fragments.

Texts are split at boundaries that no token can span, usually between words. Nearly all fragments
are repeats, so each worker caches their results. Caching saves time and does not affect the output.

The cache is a fixed-size, direct-mapped table. A fragment's hash selects a slot, which stores the fragment and its
result until a colliding fragment evicts them.
"""

import os
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from placeknit.llm.batches import binary_array, flatten_to_bytes
from placeknit.llm.words import splitmix64

# 72 MB at two cells (key and value) per slot. Fragments or results too long for their cell are not cached.
MEMO_SLOTS = 1_500_000
_CACHE_SLOT_BYTES = 24
# Bytes of text to process at once. Larger slices need fewer cache lookups but more memory.
SLICE_BYTES = 2**21


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def create_worker_cache(spark: SparkSession) -> Broadcast:
    """Broadcast an empty list to hold the cache. Each Python worker reuses its own copy across tasks."""
    return spark.sparkContext.broadcast([])


def map_fragments(
    data: np.ndarray,
    text_offsets: np.ndarray,
    split_mask: np.ndarray,
    compute: Callable[[list[str]], Iterable[bytes]],
    cache: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``compute`` to the fragments and return the concatenated result bytes with each text's offsets.

    ``data`` and ``text_offsets`` are the output of :func:`flatten_to_bytes`. ``split_mask`` marks the bytes that
    start a fragment, in addition to the first byte of each text.
    """
    is_boundary = np.append(split_mask, True)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = binary_array(boundaries, data).dictionary_encode()
    results, offsets = flatten_to_bytes(
        _compute_with_cache(encoded.dictionary, compute, cache).take(encoded.indices)
    )
    return results, offsets[np.searchsorted(boundaries, text_offsets)]


def _compute_with_cache(
    fragments: pa.Array,
    compute: Callable[[list[str]], Iterable[bytes]],
    cache: list[np.ndarray],
) -> pa.Array:
    if not cache:
        cache.append(np.zeros((MEMO_SLOTS, 2, _CACHE_SLOT_BYTES // 8), np.uint64))
    keys = _encode_cache_slots(fragments)
    hashes = np.zeros(len(fragments), np.uint64)
    for column in keys.T:
        hashes = splitmix64(hashes + column)
    slots = (hashes % len(cache[0])).astype(np.intp)
    cached = cache[0].take(slots, axis=0)
    fits = keys[:, -1] != 0
    is_hit = fits & (cached[:, 0] == keys).all(axis=1)

    misses = np.flatnonzero(~is_hit)
    computed = pa.array(
        compute(fragments.take(misses).cast(pa.string()).to_numpy(False).tolist()),
        pa.large_binary(),
    )
    entries = np.stack([keys[misses], _encode_cache_slots(computed)], axis=1)
    is_cacheable = entries[:, :, -1].all(axis=1)
    target_slots, first_indices = np.unique(
        slots[misses[is_cacheable]], return_index=True
    )
    cache[0][target_slots] = entries[is_cacheable][first_indices]

    result_indices = (
        np.where(is_hit, len(misses) + np.cumsum(is_hit), np.cumsum(~is_hit)) - 1
    )
    return pa.concat_arrays([computed, _decode_cache_slots(cached[is_hit, 1])]).take(
        result_indices
    )


def _encode_cache_slots(values: pa.Array) -> np.ndarray:
    """Encode each value as a row of integers with its length in the last byte. Oversized values become all zeros."""
    fits = pc.less(pc.binary_length(values), _CACHE_SLOT_BYTES)
    data, offsets = flatten_to_bytes(pc.if_else(fits, values, b""))
    cells = np.zeros((len(values), _CACHE_SLOT_BYTES), np.uint8)
    lengths = np.diff(offsets).astype(np.uint8)
    (
        cells[np.arange(_CACHE_SLOT_BYTES, dtype=np.uint8) < lengths[:, None]],
        cells[:, -1],
    ) = (data, lengths)
    return cells.view(np.uint64)


def _decode_cache_slots(cells: np.ndarray) -> pa.Array:
    cells = cells.view(np.uint8)
    data = cells[np.arange(_CACHE_SLOT_BYTES, dtype=np.uint8) < cells[:, -1:]]
    return binary_array(np.append(0, np.cumsum(cells[:, -1], dtype=np.int64)), data)
