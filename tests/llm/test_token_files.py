import random

import numpy as np
import pyarrow as pa
import pytest

from placeknit.llm import fragments, rans, token_files
from placeknit.llm.fragments import get_tokenizer_path
from placeknit.llm.queries import ENCODING_MODEL, token_stream
from placeknit.llm.token_files import (
    read_token_files,
    build_token_file_index,
    write_token_files,
)
from placeknit.llm.token_ids import TextEncoder
from tests.llm.brute_force import packed, encode_texts, build_token_index
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_words,
    text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, configured, collect_rows


def generate_skewed_ids(count):
    return (np.random.default_rng(count).zipf(1.2, count) % 70_000).astype(rans.ID)


def test_sample_matches_reference_tokenizer(spark, sample, sample_dir):
    expected = build_token_index(sorted(sample("documents", "doc_id", "text")))
    assert_same_rows(collect_rows(token_stream(spark, sample_dir)), expected)


def test_edge_case_rows_round_trip_across_parts_and_frames(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "SLICE_BYTES", 2_000)
    monkeypatch.setattr(token_files, "FRAME_IDS", 500)
    texts = [
        *EDGE_CASE_TEXTS,
        text(generate_words(0, 60_000)),
        *(text(generate_words(seed, seed)) for seed in range(150)),
    ]
    docs = [
        (None, "no id"),
        *((i * 2**50, body) for i, body in enumerate(texts, -20)),
        *[(2**62, "twice")] * 2,
    ]
    docs_df = with_conflicting_columns(
        frame(docs[::-1], DOCS_SCHEMA), "start", "part", "origin"
    ).repartition(3)
    path = str(tmp_path / "tokens")
    expected = build_token_index(docs)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(docs_df, path, get_tokenizer_path(ENCODING_MODEL), 0)

    assert (
        spark.read.parquet(f"{path}/frames").count()
        > spark.read.parquet(f"{path}/parts").count()
        > 1
    )
    assert_same_rows(collect_rows(build_token_file_index(spark, path)), expected)
    range_df = read_token_files(
        spark, path, expected[15][1] - 1, expected[60][1]
    ).orderBy("start")
    assert [row.ids for row in range_df.collect()] == list(
        map(packed, encode_texts(body for _, body in docs[15:60]))
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, path, get_tokenizer_path(ENCODING_MODEL), 0)


@pytest.mark.parametrize(
    "docs", [[], [(3, None)], [(3, "c"), (1, "a b"), (3, "c"), (2, "")]]
)
def test_preserves_input_order_without_sort_keys(spark, frame, tmp_path, docs):
    write_token_files(
        frame(docs, DOCS_SCHEMA),
        str(tmp_path / "tokens"),
        get_tokenizer_path(ENCODING_MODEL),
        0,
        order=(),
    )
    assert_same_rows(
        collect_rows(build_token_file_index(spark, str(tmp_path / "tokens"))),
        build_token_index(docs),
    )


@pytest.mark.parametrize("model", [ENCODING_MODEL, "word_bpe_49k.json"])
def test_text_splitting_and_full_cache_do_not_change_token_ids(
    spark, monkeypatch, model
):
    monkeypatch.setattr(fragments, "MEMO_SLOTS", 500)
    rng = random.Random(0)
    substrings = [
        *"   \n\n\t\r.,'asZ1é×÷ɏώҁ҂<!\x1c\x85\xa0  　日",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    encoder = TextEncoder(spark, get_tokenizer_path(model))
    for _ in range(3):
        texts = [
            "".join(rng.choices(substrings, k=rng.randrange(14))) for _ in range(3_000)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            [*doc_tokens.tolist(), 0] for doc_tokens in np.split(ids, offsets[1:-1])
        ] == encode_texts(texts, model)


@pytest.mark.parametrize(
    "count",
    [
        1,
        31,
        33,
        rans.IDS_PER_SEGMENT,
        rans.IDS_PER_SEGMENT + 1,
        rans.IDS_PER_BLOCK,
        150_001,
    ],
)
def test_rans_round_trip_is_lossless(count):
    for ids in (generate_skewed_ids(count), np.full(count, 7, rans.ID)):
        freq_table = rans.build_frequency_table(ids)
        assert np.array_equal(
            rans.decode(freq_table, rans.encode(freq_table, ids), 0, count), ids
        )


def test_compressed_size_is_close_to_entropy():
    ids = generate_skewed_ids(10**6)
    counts = np.unique_counts(ids).counts
    entropy_bytes = -(counts * np.log2(counts / len(ids))).sum() / 8
    assert (
        entropy_bytes
        < sum(map(len, rans.encode(rans.build_frequency_table(ids), ids)))
        < 1.03 * entropy_bytes
    )


def test_corruption_is_detected_and_does_not_affect_other_blocks():
    ids = generate_skewed_ids(3 * rans.IDS_PER_BLOCK)
    freq_table = rans.build_frequency_table(ids)
    first_block, *other_blocks = rans.encode(freq_table, ids)
    # Deliberately corrupt the first block by truncating it or flipping a bit.
    for corrupt_block in (
        first_block[:-4],
        first_block[:900] + bytes([first_block[900] ^ 1]) + first_block[901:],
    ):
        with pytest.raises(ValueError, match="block fails"):
            rans.decode(freq_table, [corrupt_block, *other_blocks], 0, 10)
        assert np.array_equal(
            rans.decode(freq_table, [corrupt_block, *other_blocks], 100_000, 150_000),
            ids[100_000:150_000],
        )
    with pytest.raises(ValueError, match="ids fail"):
        rans.decode(rans.build_frequency_table(ids[:999]), other_blocks, 0, 10)
    with pytest.raises(ValueError, match="table fails"):
        rans.decode(freq_table[:-1], other_blocks, 0, 10)
    with pytest.raises(ValueError, match="end before"):
        rans.decode(freq_table, other_blocks, 0, len(ids))
