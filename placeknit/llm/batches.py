"""Rebatch a task's Arrow data so that its memory usage does not depend on Spark's batch boundaries."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placeknit.functions.arrays import batch_by_size, find_run_starts

# Added to each row's text size, which bounds the rows per slice even when the texts are tiny.
_ROW_OVERHEAD_BYTES = 256


def slice_by_text_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``target_bytes`` bytes of ``text`` each. An oversized text is never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES
        for row_indices in batch_by_size(
            np.arange(batch.num_rows), sizes, target_bytes
        ):
            yield batch.slice(row_indices[0], len(row_indices))


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch],
    get_row_sizes: Callable[[pa.RecordBatch], np.ndarray],
    target_size: int,
) -> Iterator[pa.RecordBatch]:
    """Split and merge batches so each one's row sizes total about ``target_size``, regardless of input batching."""

    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        cumulative_size = 0
        for batch in filter(len, batches):
            offsets = cumulative_size + np.append(0, np.cumsum(get_row_sizes(batch)))
            batch_ids = offsets[:-1] // target_size
            cumulative_size = offsets[-1]
            for start, stop in pairwise([*find_run_starts(batch_ids), batch.num_rows]):
                yield batch_ids[start], batch.slice(start, stop - start)

    return (
        pa.concat_batches([batch_slice for _, batch_slice in group])
        for _, group in groupby(iter_slices(), itemgetter(0))
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of consecutive rows with equal values in the integer columns ``keys``."""

    def iter_runs() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, stop in pairwise([0, *boundaries.tolist(), batch.num_rows]):
                yield key_values[start].tolist(), batch.slice(start, stop - start)

    for _, group in groupby(iter_runs(), itemgetter(0)):
        slices = [batch_slice for _, batch_slice in group]
        yield slices[0] if len(slices) == 1 else pa.concat_batches(slices)


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their start offsets. The last offset is the total length."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array whose element ``k`` is ``data[offsets[k]:offsets[k + 1]]``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array whose element ``k`` is ``values[offsets[k]:offsets[k + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
