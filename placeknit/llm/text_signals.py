"""Document-level text quality signals, computed with built-in Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from placeknit.llm.documents import let, window_hashes

REPEAT_WINDOW_WORDS = 8

# In Java regexes, whitespace is the space character and code points 9 to 13.
_WORD_PATTERN = r"\S+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_UPPERCASE_PATTERN = r"\p{Lu}"
_NON_LETTER_PATTERN = r"[^\p{L}\p{M}\s]"
# Most characters match none of the three classes above, so they are stripped once before counting.
_PLAIN_TEXT_PATTERN = "[a-z ]+"


def text_signals(text: Column) -> Column:
    """Return a struct of quality signal counts for a non-null text. Words are split on ASCII whitespace.

    Fields: ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the characters ``#*$%&|<>``;
    ``n_dup_lines``, the non-blank lines that duplicate an earlier line; ``n_repeat_words``, the words covered by any
    repeated window of ``REPEAT_WINDOW_WORDS`` words; ``n_capitals``; and ``n_non_letters`` within words.
    """

    def build_signals(words: Column, special_chars: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(special_chars, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": F.regexp_count(special_chars, F.lit(_UPPERCASE_PATTERN)),
            "n_non_letters": F.regexp_count(special_chars, F.lit(_NON_LETTER_PATTERN)),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    stripped_text = F.regexp_replace(text, _PLAIN_TEXT_PATTERN, "")
    return let(
        all_words,
        lambda words: let(
            stripped_text, lambda special_chars: build_signals(words, special_chars)
        ),
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    A hash check rules out repeats for most texts. For the rest, the windows are sorted and compared as strings.
    """
    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW_WORDS + 1)

    def build_window(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW_WORDS)).alias("text"),
            start.alias("start"),
        )

    n_duplicate_hashes = let(
        window_hashes(words, REPEAT_WINDOW_WORDS), _count_duplicates
    )
    repeated_starts = let(
        F.sort_array(F.transform(starts, build_window)), _duplicate_window_starts
    )
    has_no_repeats = (F.size(words) <= REPEAT_WINDOW_WORDS) | (n_duplicate_hashes == 0)
    return F.when(has_no_repeats, 0).otherwise(
        let(F.sort_array(repeated_starts), _count_covered_words)
    )


def _duplicate_window_starts(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        prev_text, next_text = (
            F.get(windows, index + offset)["text"] for offset in (-1, 1)
        )
        return (window["text"] == prev_text) | (window["text"] == next_text)

    return F.filter(windows, is_duplicate)["start"]


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted ``starts``, counting overlaps only once."""
    word_counts = F.transform(
        starts,
        lambda start, index: F.least(
            F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW_WORDS)
        ),
    )
    return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)
