"""Tests for matching on shared words when single words are too common to be join keys. All texts are synthetic."""

import math
from collections import Counter
from itertools import product

from placeknit.operators import word_matching
from tests.support import assert_same_rows, collect_rows


def test_word_pair_join_limits_candidates_without_losing_matches(frame, monkeypatch):
    def make_notes(start, stop):
        return " ".join(f"note{n}" for n in range(start, stop))

    master_texts = [
        f"name{a} no{(a + b) % 30} street{b}" for a, b in product(range(30), repeat=2)
    ]
    master_texts += ["alone", make_notes(0, 70), make_notes(100, 145)]
    incoming_texts = [
        *master_texts[::3],
        "name1 street2",
        "alone name3",
        "",
        make_notes(25, 70),
        make_notes(100, 155),
        make_notes(3, 72),
    ]
    join_calls = []
    original_join = word_matching.salted_join
    monkeypatch.setattr(
        word_matching,
        "salted_join",
        lambda *args: join_calls.append(args) or original_join(*args),
    )
    records = [(n, -n, text) for n, text in enumerate(master_texts)]
    candidates_df = frame(records, "master_row int, customer_id int, match_key string")
    matches_df = word_matching.match_weighted_words(
        frame(enumerate(incoming_texts), "row_id int, match_key string"), candidates_df
    )
    doc_frequencies = Counter(word for text in master_texts for word in text.split())

    def sum_squared_idf(words):
        return sum(
            (1 + math.log((1 + len(master_texts)) / (1 + doc_frequencies[word]))) ** 2
            for word in words
        )

    def cosine_similarity(a, b):
        return sum_squared_idf(set(a.split()) & set(b.split())) / math.sqrt(
            sum_squared_idf(a.split()) * sum_squared_idf(b.split())
        )

    def find_best_match(text):
        master_row = max(
            range(len(master_texts)),
            key=lambda n: round(cosine_similarity(text, master_texts[n]), 9),
        )
        return (
            master_row,
            -master_row,
            cosine_similarity(text, master_texts[master_row]),
        )

    best_matches = [
        (row_id, *find_best_match(text))
        for row_id, text in enumerate(incoming_texts)
        if text
    ]
    assert_same_rows(
        collect_rows(matches_df), [match for match in best_matches if match[-1] >= 0.7]
    )
    assert original_join(*join_calls[0]).count() < 5 * len(incoming_texts)
