"""Blocking keys and signatures for similar texts, built from character n-grams."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from placeknit.functions.arrays import expand_ranges

_HASH_ARRAY_TYPE = ArrayType(LongType())
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def minhash_bands(
    text: Column, width: int, padding: int, bands: int, band_size: int
) -> Column:
    """Return one MinHash LSH key per band.

    Texts whose n-grams have Jaccard similarity J share each key with probability ``J ** band_size``.
    """
    multipliers = np.random.default_rng(0).integers(
        2**64, size=(bands, band_size), dtype=np.uint64
    ) | np.uint64(1)

    @F.arrow_udf(_HASH_ARRAY_TYPE)
    def band_keys(texts: pa.Array) -> pa.Array:
        hashes, counts = _hash_ngrams(texts, width, padding)
        starts = np.cumsum(counts) - counts
        keys = np.zeros((bands, len(texts)), np.uint64)
        for band, row in np.ndindex(multipliers.shape):
            keys[band] = _mix_hash(
                keys[band]
                + np.minimum.reduceat(hashes * multipliers[band, row], starts)
            )
        return _to_list_array(keys.T.ravel(), np.full(len(texts), bands))

    return band_keys(text)


def gram_bitmap(text: Column, width: int, words: int) -> Column:
    """Hash a text's unpadded n-grams into a bitmap of 64-bit words.

    The Hamming distance between two bitmaps is a lower bound on the number of n-grams in which the texts differ.
    """

    @F.arrow_udf(_HASH_ARRAY_TYPE)
    def set_bits(texts: pa.Array) -> pa.Array:
        hashes, counts = _hash_ngrams(texts, width, 0)
        bitmaps = np.zeros((len(texts), words), np.uint64)
        np.bitwise_or.at(
            bitmaps,
            (np.repeat(np.arange(len(texts)), counts), hashes // 64 % words),
            1 << hashes % 64,
        )
        return _to_list_array(bitmaps.ravel(), np.full(len(texts), words))

    return set_bits(text)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values + _GOLDEN_RATIO) * _GOLDEN_RATIO
    return values ^ (values >> np.uint64(32))


def _hash_ngrams(
    texts: pa.Array, width: int, padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated n-gram hashes of all texts and the count per text, which is always at least one."""
    pad = "\0" * padding
    padded = [
        (pad + text + pad).ljust(width, "\0")
        for text in texts.fill_null("").to_pylist()
    ]
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    ends = np.cumsum(lengths)
    _, starts = expand_ranges(ends - lengths, ends - width + 1)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes = _mix_hash(hashes + code_points[starts + offset])
    return hashes, lengths - width + 1


def _to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), values.view(np.int64)
    )
