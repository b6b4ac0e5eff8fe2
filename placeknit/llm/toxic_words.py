"""Tokenize batches of texts for toxicity filtering, normalizing case and obfuscated spellings."""

import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placeknit.llm.batches import binary_array, flatten_to_bytes
from placeknit.llm.words import split_terms

# A stem is a word prefix of one of these lengths, followed by the marker.
STEM_LENGTHS, STEM_MARK = (4, 5, 6, 7), "-"

# Characters substituted for letters (leetspeak). The leading ones map by position to the letters they resemble.
_OBFUSCATION_CHARS = "013457@$*#"
_HOMOGLYPH_LETTERS = "oieastas"
# Characters trimmed from both ends of a word, in addition to the ASCII punctuation that separates words.
_STRIP_CHARS = "*#«»‹›“”„‘’‚¡¿…–— "

_SEPARATORS = set(string.punctuation) - set(_OBFUSCATION_CHARS)
_NORMALIZATION_TABLE = bytes(
    0 if byte <= ord(" ") or chr(byte) in _SEPARATORS else byte for byte in range(256)
)
_DEOBFUSCATION_TABLE = bytes.maketrans(
    _OBFUSCATION_CHARS[: len(_HOMOGLYPH_LETTERS)].encode(), _HOMOGLYPH_LETTERS.encode()
)
_OBFUSCATED_PATTERN = rf"\pL[{re.escape(_OBFUSCATION_CHARS)}]+\pL"


class TokenizedBatch:
    """The dictionary-encoded words of a batch of texts.

    Word ``k`` belongs to text ``owners[k]`` and has dictionary index ``spellings[k]``. Normalized forms and flags
    are computed once per dictionary entry.
    """

    def __init__(self, texts: pa.Array):
        words, offsets = split_terms(texts, _NORMALIZATION_TABLE)
        encoded = words.dictionary_encode()
        self.n_words = np.diff(offsets)
        self.spellings = encoded.indices.to_numpy()
        self.owners = np.repeat(np.arange(len(texts)), self.n_words)

        trimmed = pc.utf8_trim(encoded.dictionary.cast(pa.string()), _STRIP_CHARS)
        self.is_shouted = np.asarray(
            pc.and_(pc.utf8_is_upper(trimmed), pc.greater(pc.utf8_length(trimmed), 1))
        )
        self.is_masked = np.asarray(
            pc.match_substring_regex(trimmed, _OBFUSCATED_PATTERN)
        )
        self.plain, self.is_stretched = _normalize_obfuscated_words(
            pc.utf8_lower(trimmed)
        )

    def terms(self) -> list[pa.Array]:
        """Return each dictionary entry's lexicon keys: its normalized form and its stems (null if too short)."""
        lengths = pc.utf8_length(self.plain)

        def extract_stems(length: int) -> pa.Array:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(self.plain, 0, length), "", STEM_MARK
            )
            return pc.if_else(pc.greater_equal(lengths, length), stems, None)

        return [self.plain, *map(extract_stems, STEM_LENGTHS)]

    def places(self, mask: np.ndarray) -> np.ndarray:
        """Return the positions of the words whose dictionary entry is selected by ``mask``."""
        return np.flatnonzero(mask[self.spellings])

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners[positions], minlength=len(self.n_words))


def _normalize_obfuscated_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Replace homoglyphs with letters and collapse runs of three or more identical letters to one.

    Returns the normalized words and a mask of those that contained such a run.
    """
    data, starts = flatten_to_bytes(words)
    translated = np.frombuffer(data.tobytes().translate(_DEOBFUSCATION_TABLE), np.uint8)
    is_repeat = np.append(
        (data == np.roll(data, 1)) & (data >= ord("a")) & (data <= ord("z")), False
    )
    is_repeat[starts] = False
    to_drop = np.flatnonzero(
        is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    )
    n_dropped = np.searchsorted(to_drop, starts)
    return (
        binary_array(starts - n_dropped, np.delete(translated, to_drop)).cast(
            pa.string()
        ),
        np.diff(n_dropped) > 0,
    )
