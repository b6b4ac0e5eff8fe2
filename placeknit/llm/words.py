"""Split batches of texts into words and compute 64-bit hashes of arbitrary word spans."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placeknit.functions.arrays import expand_ranges
from placeknit.llm.batches import binary_array, flatten_to_bytes

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that mixes each input bit into all 64 output bits."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def span_hashes(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a polynomial rolling hash for each span of ``hashes``, at a cost independent of span length."""
    factors = (
        np.full(len(hashes) + 1, base, np.uint64)
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    powers, inverses = map(np.cumprod, factors)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[:-1], out=prefix_sums[1:])
    return splitmix64((prefix_sums[stops] - prefix_sums[starts]) * inverses[starts])


def split_terms(
    texts: pa.Array, translation_table: bytes
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Return the terms of all texts as one flat array, and each text's offsets into it.

    ``translation_table`` maps each of the 256 byte values to its normalized byte, or to 0 for a separator.
    """
    data, text_starts = flatten_to_bytes(texts)
    translated = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    in_term = translated != 0
    follows_separator = np.append(True, translated == 0)
    follows_separator[text_starts] = True
    is_term_start = in_term & follows_separator[:-1]
    term_bytes = translated[in_term]
    terms = binary_array(
        np.append(np.flatnonzero(is_term_start[in_term]), len(term_bytes)), term_bytes
    )
    return terms, np.searchsorted(np.flatnonzero(is_term_start), text_starts)


class TokenizedTexts:
    """A batch of texts split into words on ASCII spaces and control characters.

    Words are indexed across the whole batch: text ``k`` covers the range ``[bounds[k], bounds[k + 1])``.
    """

    def __init__(self, texts: pa.Array):
        # Pad each text with eight spaces to separate it from the next and allow a 64-bit read of its last word's tail.
        self._data, self._text_starts = flatten_to_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " " * 8)
        )
        word_boundaries = np.flatnonzero(np.diff(self._data > ord(" "), prepend=False))
        self._starts = word_boundaries[::2]
        self._stops = word_boundaries[1::2]
        self.bounds = np.searchsorted(self._starts, self._text_starts)

    def excerpt(self, start: int, stop: int) -> bytes:
        """Return the text spanning the words in ``[start, stop)``."""
        return self._data[self._starts[start] : self._stops[stop - 1]].tobytes()

    def char_spans(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each word within one text, in code points."""
        text_start = self._text_starts[text_idx]
        word_slice = slice(*self.bounds[text_idx : text_idx + 2])
        continuations = np.flatnonzero(
            self._data[text_start : self._text_starts[text_idx + 1]] >> 6 == 0b10
        )
        starts = self._starts[word_slice] - text_start
        stops = self._stops[word_slice] - text_start
        return starts - np.searchsorted(continuations, starts), stops - np.searchsorted(
            continuations, stops
        )

    def hashes(self) -> np.ndarray:
        """Return one hash per word, computed over all of its bytes."""
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))

        def read_chunks(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
            return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(stops - starts, 8)]

        hashes = splitmix64(read_chunks(self._starts, self._stops))
        lengths = self._stops - self._starts
        long_words = np.flatnonzero(lengths > 8)
        long_word_idx, chunk_idx = expand_ranges(
            np.ones_like(long_words), (lengths[long_words] + 7) // 8
        )
        word_idx = long_words[long_word_idx]
        tail_chunks = read_chunks(
            self._starts[word_idx] + 8 * chunk_idx, self._stops[word_idx]
        )
        np.add.at(
            hashes,
            word_idx,
            splitmix64(tail_chunks + chunk_idx.view(np.uint64) * _HASH_BASE),
        )
        return hashes

    def span_hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return one hash for each word span ``[starts[i], stops[i])``."""
        return span_hashes(self.hashes(), starts, stops)
