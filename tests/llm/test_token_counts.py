import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from placeknit.llm.fragments import get_tokenizer_path
from placeknit.llm.piece_model import read_merge_ranks
from placeknit.llm.queries import COUNTING_MODEL, document_token_counts
from placeknit.llm.token_counts import count_pieces, count_tokens
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_words,
    text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def model_file():
    return get_tokenizer_path(COUNTING_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def ranks(model_file):
    return read_merge_ranks(model_file)


def counted(tokenizer, docs):
    return [
        (doc_id, len((body or "").encode()), len(tokenizer.encode(body or "")))
        for doc_id, body in docs
    ]


def test_sample_matches_sentencepiece(spark, library, sample, sample_dir):
    expected = [
        (*row, row[2] > 4096)
        for row in counted(library, sample("documents", "doc_id", "text"))
    ]
    assert_same_rows(collect_rows(document_token_counts(spark, sample_dir)), expected)


def test_edge_case_rows_match_sentencepiece(frame, library, ranks, model_file):
    rng, pieces = random.Random(0), sorted(ranks)
    random_texts = ("".join(rng.choices(pieces, k=60)) for _ in range(300))
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        text(generate_words(1, 200_000)),
        "".join(generate_words(2, 20_000)),
    ]
    docs = [*enumerate(texts), (None, "no id"), (1, "twice"), (1, "twice")]
    counts_df = count_tokens(
        with_conflicting_columns(frame(docs, DOCS_SCHEMA), "n_tokens", "n_bytes"),
        model_file,
    )
    assert_same_rows(collect_rows(counts_df), counted(library, docs))


def test_invalid_utf8_bytes_are_replaced(spark, library, model_file):
    # The text deliberately contains an invalid UTF-8 byte.
    docs_df = spark.range(1).select(
        F.col("id").alias("doc_id"),
        F.unhex(F.lit("61FF62")).cast("string").alias("text"),
    )
    assert collect_rows(count_tokens(docs_df, model_file)) == counted(
        library, [(0, "a�b")]
    )


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_empty_input_and_null_or_empty_text(frame, library, model_file, docs):
    assert_same_rows(
        collect_rows(count_tokens(frame(docs, DOCS_SCHEMA), model_file)),
        counted(library, docs),
    )


@settings(deadline=None, max_examples=400)
@given(st.text("aeinst .-=\n", min_size=1, max_size=60) | st.text(min_size=1))
def test_bpe_piece_count_matches_sentencepiece(library, ranks, body):
    assert count_pieces(ranks, " " + body.replace("▁", " ")) == len(
        library.encode(body)
    )


def test_rejects_non_bpe_model(tmp_path):
    # Synthetic model file that only sets the model type to unigram.
    (tmp_path / "unigram.model").write_bytes(b"\x12\x02\x18\x01")
    with pytest.raises(ValueError, match="be a BPE model"):
        read_merge_ranks(str(tmp_path / "unigram.model"))
