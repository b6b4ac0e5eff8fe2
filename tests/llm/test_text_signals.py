import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from placeknit.llm.documents import window_hashes
from placeknit.llm.text_signals import text_signals
from tests.llm.brute_force import compute_base_signals

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
# Includes uppercase, lowercase and non-BMP letters, a combining accent, an emoji, and whitespace that is not a word delimiter.
CHARACTERS = (
    "abz AZ09#|.\u00e9\u00c9\u4e2d\U00010400\u0301\U0001f600\x1c\x85\u00a0\u2028"
    + ASCII_WHITESPACE
)


@pytest.mark.parametrize("width", [1, 2, 3, 4, 5, 8, 9])
def test_window_hashes_are_equal_iff_words_are_equal(frame, width):
    rng = random.Random(width)
    rows = [(rng.choices(["a", "aa"], k=count),) for count in (*range(12), 600)]
    hashed_df = frame(rows, "words array<string>").select(
        "words", window_hashes(F.col("words"), width)
    )
    pairs = set()
    for words, hashes in hashed_df.collect():
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        pairs.update(zip(windows, hashes, strict=True))
    assert [len(set(values)) for values in zip(*pairs)] == [len(pairs)] * 2


def test_signals_match_brute_force_on_unicode_edge_cases(frame):
    rng = random.Random(0)
    # Synthetic texts built from random characters.
    rows = [
        ("".join(rng.choices(CHARACTERS, k=count)) * (1 + count % 2),)
        for count in range(200)
    ]
    for text, signals in (
        frame(rows, "text string").select("text", text_signals(F.col("text"))).collect()
    ):
        categories = [
            unicodedata.category(char) for char in text if char not in ASCII_WHITESPACE
        ]
        n_non_letters = sum(category[0] not in "LM" for category in categories)
        assert tuple(signals) == (
            *compute_base_signals(text)[:-1],
            categories.count("Lu"),
            n_non_letters,
        )
