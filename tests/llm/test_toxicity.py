"""Tests for toxicity scoring. All insults and their obfuscated variants are synthetic."""

import re
import string
import zlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
import pytest

from placeknit.llm.lexicon import (
    NUM_FOLDS,
    STRENGTH_THRESHOLDS,
    UNSEEN_FOLD,
    Lexicon,
    learn_lexicon,
)
from placeknit.llm.queries import toxicity_scores
from placeknit.llm.toxic_features import SECOND_PERSON_PRONOUNS, extract_text_features
from placeknit.llm.toxicity import ToxicityModel, ToxicitySettings, fit_toxicity
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_words,
    text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["zorkhead", "vexwit", "quibnose", "quibnosed"]
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "punctuation": string.punctuation,
    "exclamations": "!",
    "questions": "?",
}
SMALL_MODEL_SETTINGS = ToxicitySettings(trees=3)


def spellings(doc_text):
    return [
        word.strip("*#«»‹›“”„‘’‚¡¿…–— ")
        for word in re.findall(r"[0-9A-Za-z@$*#\x7f-\U0010ffff]+", doc_text)
    ]


def plain(word):
    collapsed = re.sub(r"([a-z])\1\1+", r"\1", word.replace("İ", "i").lower())
    return collapsed.translate(str.maketrans("013457@$", "oieastas"))


def terms(word):
    return {
        plain(word),
        *(
            plain(word)[:length] + "-"
            for length in range(4, min(len(plain(word)), 7) + 1)
        ),
    }


def features(doc_text, term_strengths):
    """Compute the expected features for one document with a word-by-word reference implementation."""
    words = spellings(doc_text)
    strengths = [
        max(term_strengths.get(term, 0) for term in terms(word)) for word in words
    ]
    hits_by_level = {
        level: [pos for pos, value in enumerate(strengths) if value >= threshold]
        for level, threshold in STRENGTH_THRESHOLDS.items()
    }
    pronoun_positions = [
        pos for pos, word in enumerate(words) if plain(word) in SECOND_PERSON_PRONOUNS
    ]
    distances = [
        min(abs(pos - pronoun_pos) for pronoun_pos in pronoun_positions)
        for pos in hits_by_level["weak"]
        if pronoun_positions
    ]
    masked = [bool(re.search(r"[^\W\d_][013457@$*#]+[^\W\d_]", word)) for word in words]
    stretched = [bool(re.search(r"([a-z])\1\1", word.lower())) for word in words]
    raw_counts = {
        **{f"{level}_density": len(hits) for level, hits in hits_by_level.items()},
        **{
            f"{name}_rate": sum(map(doc_text.count, chars))
            for name, chars in CHARACTER_CLASSES.items()
        },
        "second_person_rate": len(pronoun_positions),
        "shouted_rate": sum(word.isupper() and len(word) > 1 for word in words),
        "masked_rate": sum(masked),
        "stretched_rate": sum(stretched),
    }
    bursts = {
        level: [bisect_left(hits, pos + 100) - i for i, pos in enumerate(hits)]
        for level, hits in hits_by_level.items()
    }
    return {
        "n_words": len(words),
        **{name: count / max(len(words), 1) for name, count in raw_counts.items()},
        **{f"{level}_words": len(hits) for level, hits in hits_by_level.items()},
        **{f"{level}_burst": max(sizes, default=0) for level, sizes in bursts.items()},
        **dict(
            zip(
                ["second_strength", "top_strength"],
                sorted([0, 0, *(strengths[pos] for pos in hits_by_level["weak"])])[-2:],
            )
        ),
        "second_person_proximity": 1 / min(distances, default=np.inf),
        "aimed_words": sum(distance <= 4 for distance in distances),
        "disguised_words": sum(
            masked[pos] or stretched[pos] for pos in hits_by_level["weak"]
        ),
    }


def made_up(number):
    """Generate a synthetic document. Every fourth document contains two insults."""
    words = generate_words(number, 30 + number % 170)
    if number % 4 == 0:
        words[5], words[20] = INSULTS[number // 4 % 4], INSULTS[number // 16 % 4]
    return text(words)


def test_classifies_held_out_documents_without_label_leakage(
    spark, frame, sample, sample_dir, tmp_path
):
    result = toxicity_scores(spark, sample_dir)
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    rows = collect_rows(result)
    labels = dict(sample("labels", "doc_id", "toxic"))
    assert sorted(row[:1] for row in rows) == sorted(sample("documents", "doc_id"))
    for doc_id, held_out, score, predicted in rows:
        assert (
            held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
            and 0 <= score <= 1
            and predicted == (score >= 0.5)
        )
    eval_pairs = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in labels
    ]
    assert eval_pairs.count((1, 1)) > 2 * eval_pairs.count((1, 0)) and eval_pairs.count(
        (0, 0)
    ) > 30 * eval_pairs.count((0, 1))

    held_out_ids = {doc_id for doc_id, held_out, *_ in rows if held_out}
    flipped_df = frame(
        [
            (doc_id, toxic ^ (doc_id in held_out_ids))
            for doc_id, toxic in labels.items()
        ],
        LABELS_SCHEMA,
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    frame(sample("documents", "doc_id", "text"), DOCS_SCHEMA).repartition(
        3
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(collect_rows(toxicity_scores(spark, str(tmp_path))), rows)


def test_features_match_reference_implementation():
    term_strengths = {
        "zorkhead": 99.0,
        "quib-": 20.0,
        "quibnose": 60.0,
        "vexwit": 7.0,
        "one": 2.0,
    }
    entries = {
        "term": list(term_strengths),
        "strengths": [
            [0.0] * UNSEEN_FOLD + [value] for value in term_strengths.values()
        ],
    }
    texts = [
        "Zorkhead",
        "you",
        "YOU ARE A Z0RKH3AD!!! «Quiiiibnose», what a v*xwit?? quib qui ###vexwit*** I 1000",
        text(
            ["vexwit"],
            generate_words(1, 97),
            ["zorkhead", "quibs"],
            generate_words(2, 3),
            ["du"],
            generate_words(3, 4),
            ["quibs"] * 3,
        ),
        text(generate_words(4, 30_000), ["tú,zorkhead."]),
        *(doc_text or "" for doc_text in EDGE_CASE_TEXTS),
    ]
    for fold, fold_strengths in ((UNSEEN_FOLD, term_strengths), (0, {})):
        actual = extract_text_features(
            pa.array(texts), np.full(len(texts), fold), Lexicon(pa.table(entries))
        )
        for i, doc_text in enumerate(texts):
            assert {
                name: values[i] for name, values in actual.items()
            } == pytest.approx(features(doc_text, fold_strengths)), i


def test_term_strengths_are_computed_out_of_fold(frame):
    rows = [
        (number % NUM_FOLDS, number % 4 == 0, made_up(number)) for number in range(120)
    ]
    tokenized_docs = [
        (fold, is_toxic, set().union(*map(terms, spellings(doc_text))))
        for fold, is_toxic, doc_text in rows
    ]

    def compute_doc_frequency(term, excluded_fold, label):
        contains_term = [
            term in doc_terms
            for fold, is_toxic, doc_terms in tokenized_docs
            if fold != excluded_fold and is_toxic == label
        ]
        return np.mean(contains_term) + 2 / len(rows)

    entries = collect_rows(
        learn_lexicon(
            frame(rows, "fold int, is_toxic boolean, text string"), 50, ["given"]
        ).entries
    )
    assert (
        entries[0][0] == "given"
        and {*INSULTS, "quib-"} <= set(dict(entries))
        and len(entries) <= 51
    )
    for term, strengths in entries[1:]:
        assert strengths == pytest.approx(
            [
                compute_doc_frequency(term, k, True)
                / compute_doc_frequency(term, k, False)
                for k in range(6)
            ]
        )


def test_saved_model_is_robust_to_obfuscation_and_near_duplicates(
    spark, frame, large_cluster, tmp_path
):
    harmless_words = [f"harmless{letter}" for letter in "bcdfghjklm"]
    near_duplicates = [
        text(
            apply_random_edits(generate_words(1, 80), 2, seed),
            harmless_words,
            INSULTS[:2],
        )
        for seed in range(200)
    ]
    docs = [
        *enumerate(map(made_up, range(400))),
        *enumerate(near_duplicates, 1_000),
        *enumerate(EDGE_CASE_TEXTS, 2_000),
        (None, "x"),
    ]
    labels = [
        (doc_id, int(any(word in (doc_text or "") for word in INSULTS)))
        for doc_id, doc_text in docs
    ]
    input_dfs = frame(docs * 2, DOCS_SCHEMA), frame(
        [*labels, (0, 0), (1, None), (5_000, 1)], LABELS_SCHEMA
    )
    model = fit_toxicity(
        *(
            with_conflicting_columns(df, "label", "fold", "is_toxic")
            for df in input_dfs
        ),
        SMALL_MODEL_SETTINGS,
    )
    model.save(spark, f"{tmp_path}/model")

    toxic_texts = [
        *map(made_up, range(400, 480, 4)),
        text(generate_words(1, 40), ["Z0RKH3AD!", "veeexwit"]),
        text(generate_words(2, 50_000), INSULTS),
    ]
    clean_texts = [
        *map(made_up, range(401, 480, 2)),
        text(generate_words(3, 40), harmless_words),
        *EDGE_CASE_TEXTS,
    ]
    test_df = frame(
        [
            *((1, doc_text) for doc_text in toxic_texts),
            *((None, doc_text) for doc_text in clean_texts),
        ],
        DOCS_SCHEMA,
    )
    test_df = with_conflicting_columns(test_df, "score", "features", "n_words")
    scores = collect_rows(
        ToxicityModel.load(spark, f"{tmp_path}/model")
        .score(test_df)
        .select("doc_id", "score")
    )
    expected = [(1, True)] * len(toxic_texts) + [(None, False)] * len(clean_texts)
    assert [(doc_id, score >= 0.5) for doc_id, score in scores] == expected
    assert scores == collect_rows(model.score(test_df).select("doc_id", "score"))


@pytest.mark.parametrize(
    "labels, score", [([], 0.0), ([(1, 0), (2, 0)], 0.0), ([(1, 1), (2, 1)], 1.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(frame, labels, score):
    docs_df = frame([(1, "a b"), (2, None), (3, "")], DOCS_SCHEMA)
    scored_df = fit_toxicity(
        docs_df, frame(labels, LABELS_SCHEMA), SMALL_MODEL_SETTINGS
    ).score(docs_df)
    assert collect_rows(scored_df.select("doc_id", "score")) == [
        (1, score),
        (2, score),
        (3, score),
    ]


def test_empty_input_returns_no_rows(frame):
    assert (
        collect_rows(
            fit_toxicity(frame([], DOCS_SCHEMA), frame([(1, 1)], LABELS_SCHEMA)).score(
                frame([], DOCS_SCHEMA)
            )
        )
        == []
    )
