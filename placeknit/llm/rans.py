"""Static range asymmetric numeral systems (rANS; Duda, 2013) with interleaved states (Giesen, 2014).

Blocks share one frequency table and can be decoded independently. Within a block, ids are assigned round-robin to
``NUM_LANES`` states that share one stream of 32-bit words. The states are checkpointed before each segment of
``IDS_PER_SEGMENT`` ids, so segments can be decoded in parallel or individually.

Block layout (little-endian): the CRC-32 of the rest of the block; the id count; each segment's stream offset,
CRC-32 of its ids, and states; and the word stream.
"""

import struct
import zlib
from collections.abc import Sequence

import numpy as np

ID = np.dtype("<u4")
NUM_LANES = 32
IDS_PER_SEGMENT = 2**14
IDS_PER_BLOCK = 2**16

_PRECISION_BITS = 20
_TOTAL_FREQUENCY = 1 << _PRECISION_BITS
# States stay at or above this bound, and below 2**63.
_STATE_LOWER_BOUND = 1 << 31
_STEPS_PER_SEGMENT = IDS_PER_SEGMENT // NUM_LANES
_WORD_DTYPE = np.dtype("<u4")
_CHECKPOINT_DTYPE = np.dtype(
    [("place", "<u4"), ("crc", "<u4"), ("states", "<u8", NUM_LANES)]
)


def build_frequency_table(ids: np.ndarray) -> bytes:
    """Return the zlib-compressed counts of ``ids``, normalized to a fixed total with at least 1 per observed id."""
    alphabet_size = int(ids.max()) + 1
    counts = sum(
        np.bincount(chunk, minlength=alphabet_size)
        for chunk in np.array_split(ids, 1 + len(ids) // (8 * IDS_PER_BLOCK))
    )
    remaining = _TOTAL_FREQUENCY - np.count_nonzero(counts)
    if remaining < 0:
        raise ValueError(f"one table holds at most {_TOTAL_FREQUENCY} different ids")
    frequencies = counts * remaining // len(ids) + (counts > 0)
    frequencies[counts.argmax()] += _TOTAL_FREQUENCY - frequencies.sum()
    return zlib.compress(frequencies.astype(_WORD_DTYPE))


def encode(table: bytes, ids: np.ndarray) -> list[bytes]:
    """Split ``ids`` into blocks and encode them, vectorized across all blocks and lanes."""
    frequencies, cumulative = _read_frequency_table(table)
    # Pad the last block with a symbol of probability 1, which leaves the state unchanged.
    n_blocks = -(-len(ids) // IDS_PER_BLOCK)
    n_steps = -(-min(len(ids), IDS_PER_BLOCK) // NUM_LANES)
    symbols = np.full(
        (n_blocks, n_steps, NUM_LANES),
        len(frequencies),
        np.min_scalar_type(len(frequencies)),
    )
    symbols.reshape(-1)[: len(ids)] = ids
    frequencies = np.append(frequencies, np.uint64(_TOTAL_FREQUENCY))
    cumulative = np.append(cumulative, np.uint64(0))

    states = np.full((n_blocks, NUM_LANES), _STATE_LOWER_BOUND, np.uint64)
    words = np.empty(symbols.shape, _WORD_DTYPE)
    is_written = np.empty(symbols.shape, bool)
    checkpoints = np.zeros(
        (n_blocks, IDS_PER_BLOCK // IDS_PER_SEGMENT), _CHECKPOINT_DTYPE
    )
    for step in reversed(range(n_steps)):
        symbol = symbols[:, step].astype(np.intp)
        frequency = frequencies.take(symbol)
        needs_renorm = states >> 63 - _PRECISION_BITS >= frequency
        words[:, step], is_written[:, step] = states, needs_renorm
        states >>= needs_renorm.view(np.uint8) << 5
        states += states // frequency * (
            _TOTAL_FREQUENCY - frequency
        ) + cumulative.take(symbol)
        if step % _STEPS_PER_SEGMENT == 0:
            checkpoints["states"][:, step // _STEPS_PER_SEGMENT] = states
    ids_by_block = np.split(
        symbols.reshape(-1)[: len(ids)], range(IDS_PER_BLOCK, len(ids), IDS_PER_BLOCK)
    )
    return list(map(_pack_block, ids_by_block, checkpoints, words, is_written))


def decode(table: bytes, blocks: Sequence[bytes], start: int, stop: int) -> np.ndarray:
    """Return the ids in ``[start, stop)``, decoding only their segments. Raise ValueError if those are corrupt."""
    first = start // IDS_PER_SEGMENT
    last = (stop - 1) // IDS_PER_SEGMENT
    checkpoints, sizes, stream = _unpack_blocks(
        blocks[start // IDS_PER_BLOCK : (stop - 1) // IDS_PER_BLOCK + 1]
    )
    n_skipped = start % IDS_PER_BLOCK // IDS_PER_SEGMENT
    checkpoints, sizes = (
        values[n_skipped : n_skipped + last - first + 1]
        for values in (checkpoints, sizes)
    )
    if first * IDS_PER_SEGMENT + sum(sizes) < stop:
        raise ValueError("the blocks end before the ids that were asked for")

    frequencies, cumulative = _read_frequency_table(table)
    slot_to_symbol = np.arange(
        len(frequencies), dtype=np.min_scalar_type(len(frequencies))
    ).repeat(frequencies.view(int))
    states = checkpoints["states"].flatten()
    offsets = checkpoints["place"].astype(np.intp)
    ids = np.empty((len(sizes), -(-max(sizes) // NUM_LANES), NUM_LANES), ID)
    for step in range(ids.shape[1]):
        slot = states & _TOTAL_FREQUENCY - 1
        symbol = slot_to_symbol.take(slot.view(np.intp)).astype(np.intp)
        ids[:, step] = symbol.reshape(-1, NUM_LANES)
        states = (
            frequencies.take(symbol) * (states >> _PRECISION_BITS)
            + slot
            - cumulative.take(symbol)
        )
        # Renormalize: lanes below the lower bound read the next words of their segment, in lane order.
        renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
        segment = renorm_lanes // NUM_LANES
        words_read = np.bincount(segment, minlength=len(sizes))
        offsets += words_read
        word_indices = (offsets - words_read.cumsum())[segment] + np.arange(
            len(renorm_lanes)
        )
        states[renorm_lanes] = states[renorm_lanes] << 32 | stream.take(
            word_indices, mode="clip"
        )

    for decoded, size, crc in zip(
        ids.reshape(len(sizes), -1), sizes, checkpoints["crc"]
    ):
        if zlib.crc32(decoded[:size]) != crc:
            raise ValueError("decoded ids fail their checksum")
    return ids.reshape(-1)[
        start - first * IDS_PER_SEGMENT : stop - first * IDS_PER_SEGMENT
    ]


def _read_frequency_table(table: bytes) -> tuple[np.ndarray, np.ndarray]:
    try:
        frequencies = np.frombuffer(zlib.decompress(table), _WORD_DTYPE).astype(
            np.uint64
        )
    except zlib.error as exc:
        raise ValueError("a frequency table fails its checksum") from exc
    return frequencies, np.cumsum(frequencies) - frequencies


def _pack_block(
    ids: np.ndarray, checkpoints: np.ndarray, words: np.ndarray, is_written: np.ndarray
) -> bytes:
    starts = range(0, len(ids), IDS_PER_SEGMENT)
    checkpoints = checkpoints[: len(starts)]
    checkpoints["place"] = [
        np.count_nonzero(is_written[: start // NUM_LANES]) for start in starts
    ]
    checkpoints["crc"] = [
        zlib.crc32(ids[start : start + IDS_PER_SEGMENT].astype(ID)) for start in starts
    ]
    body = (
        struct.pack("<I", len(ids))
        + checkpoints.tobytes()
        + words[is_written].tobytes()
    )
    return struct.pack("<I", zlib.crc32(body)) + body


def _unpack_blocks(blocks: Sequence[bytes]) -> tuple[np.ndarray, list[int], np.ndarray]:
    """Return each segment's checkpoint and id count, and the concatenated stream that their offsets point into."""
    checkpoints = [np.empty(0, _CHECKPOINT_DTYPE)]
    sizes = []
    stream = bytearray()
    for block in blocks:
        if len(block) < 8 or block[:4] != struct.pack("<I", zlib.crc32(block[4:])):
            raise ValueError("a block fails its checksum")
        (count,) = struct.unpack_from("<I", block, 4)
        starts = range(0, count, IDS_PER_SEGMENT)
        block_checkpoints = np.frombuffer(
            block, _CHECKPOINT_DTYPE, len(starts), 8
        ).copy()
        block_checkpoints["place"] += len(stream) // _WORD_DTYPE.itemsize
        checkpoints.append(block_checkpoints)
        sizes += [min(IDS_PER_SEGMENT, count - start) for start in starts]
        stream += block[8 + block_checkpoints.nbytes :]
    # Lanes that run past the last id read this padding word.
    stream += bytes(_WORD_DTYPE.itemsize)
    return np.concatenate(checkpoints), sizes, np.frombuffer(stream, _WORD_DTYPE)
