"""Position-aware segment join keys: any two texts that reach a threshold are guaranteed to share one.

Split a text into one more segment than the maximum number of edits. Counting from the left, some segment ``j`` is then
unchanged and has exactly ``j`` edits before it (Li, Deng, Wang and Feng, PVLDB 2011). Here an edit is an insertion or a
deletion, so that segment is shifted right by ``insertions - deletions`` positions in the matching text. Each way of
splitting ``j`` into insertions and deletions gives one exact position to probe.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The number of probe positions is quadratic in the edits. Texts that allow more edits share the fallback key 0.
MAX_EDITS = 32

# Wider segments would be more selective, but leave too little text for the last one.
_MAX_SEGMENT_WIDTH = 8
_EPSILON = 1e-6


def segment_keys(text: Column, threshold: float) -> Column:
    """Return the index keys for a text, one per segment."""
    max_edits = _allowed_edits(text, threshold)
    keys = F.transform(
        F.sequence(F.lit(0), max_edits),
        lambda segment_idx: _key(text, threshold, segment_idx, F.lit(0)),
    )
    return F.when(max_edits > MAX_EDITS, F.lit([0])).otherwise(keys)


def probe_keys(text: Column, threshold: float, min_score: Column) -> Column:
    """Return probe keys that include one of the :func:`segment_keys` of every match scoring at least ``min_score``.

    ``min_score`` must be at least ``threshold``. The higher it is, the fewer keys a text needs.
    """
    max_edits = F.least(_allowed_edits(text, min_score), F.lit(MAX_EDITS))

    def keys_for_segment(segment_idx: Column) -> Column:
        # Inserted characters are not in the common subsequence, which must stay long enough to allow this many edits.
        max_insertions = F.floor(
            F.length(text)
            - segment_idx / (_max_edits_per_character(min_score) + 1e-12)
            + _EPSILON
        )
        insertion_counts = F.sequence(
            F.lit(0), F.greatest(F.least(segment_idx, max_insertions), F.lit(0))
        )
        return F.transform(
            insertion_counts,
            lambda insertions: _key(
                text, threshold, segment_idx, 2 * insertions - segment_idx
            ),
        )

    max_match_length = F.length(text) * (1 + _max_edits_per_character(min_score))
    needs_fallback_key = (
        max_match_length * _max_edits_per_character(threshold) + 1e-3 >= MAX_EDITS + 1
    )
    keys = F.flatten(F.transform(F.sequence(F.lit(0), max_edits), keys_for_segment))
    return F.concat(keys, F.when(needs_fallback_key, F.lit([0])).otherwise(F.array()))


def _max_edits_per_character[T: (float, Column)](threshold: T) -> T:
    """Return the maximum number of edits per common character between texts that reach ``threshold``."""
    return 2 * (100 - threshold) / (threshold + 1e-12)


def _allowed_edits(text: Column, threshold: float | Column) -> Column:
    """Return the maximum number of edits between the text and any match, capped at ``MAX_EDITS + 1``."""
    return F.floor(
        F.least(
            F.length(text) * _max_edits_per_character(threshold) + _EPSILON,
            F.lit(MAX_EDITS + 1),
        )
    )


def _key(text: Column, threshold: float, segment_idx: Column, shift: Column) -> Column:
    """Hash a segment with its index. Past the end of the text it is truncated or empty, as is its copy in a match."""
    width = 1 / max(_max_edits_per_character(threshold), 1 / _MAX_SEGMENT_WIDTH)
    start, stop = (
        F.floor((segment_idx + step) * width).cast("int") for step in range(2)
    )
    return F.xxhash64(
        segment_idx.cast("int"),
        F.substring(text, start + shift.cast("int") + 1, stop - start),
    )
