import pytest

import corpus_pipeline
from placeknit.llm.mixing import mix_sources
from placeknit.operators.lineage import scratch_table
from placeknit.sources.folders import Folder, get_persistent_checkpoint_dir
from tests.llm.brute_force import (
    compute_base_signals,
    contamination,
    find_jaccard_clusters,
    build_mixture,
    build_token_index,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, configured, run_in_parallel, collect_rows

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string"


def collect_stage_outputs(spark, docs_df, data_dir):
    """Run the pipeline stages in order and yield each stage's output rows."""
    columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = scratch_table(stage(spark, docs_df, data_dir))
        yield collect_rows(docs_df)


def test_sample_runs_end_to_end_and_resumes_after_failure(
    spark, sample, sample_dir, monkeypatch
):
    stage_outputs = collect_stage_outputs(
        spark, spark.read.parquet(f"{sample_dir}/documents.parquet"), sample_dir
    )
    filtered, deduped, decontaminated, mixed = (
        [row[:2] for row in next(stage_outputs)] for _ in range(4)
    )
    texts = dict(sample("documents", "doc_id", "text"))

    passing_signals = {
        doc_id: signals
        for doc_id, body in texts.items()
        if not (signals := compute_base_signals(body))[-1]
    }
    assert (
        {doc_id for doc_id, signals in passing_signals.items() if not signals[2]}
        <= set(dict(filtered))
        <= set(passing_signals)
    )
    assert_same_rows(
        deduped,
        [
            (doc_id, texts[doc_id])
            for doc_id in {row[1] for row in find_jaccard_clusters(filtered)}
        ],
    )
    contaminated_ids = {
        row[0] for row in contamination(deduped, sample("benchmark", "item_id", "text"))
    }
    assert_same_rows(
        decontaminated, [row for row in deduped if row[0] not in contaminated_ids]
    )
    assert (
        len(texts)
        > len(filtered)
        > len(deduped)
        > len(decontaminated)
        > len(set(mixed))
    )
    assert set(mixed) < set(decontaminated) and len(mixed) > len(set(mixed))

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(corpus_pipeline, "encode", lambda *_: 1 / 0)
        corpus_pipeline.run(spark, sample_dir)
    assert (
        len(
            [
                name
                for name in Folder(spark, get_persistent_checkpoint_dir(spark)).names()
                if name.startswith("corpus-")
            ]
        )
        == 1
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    token_index = collect_rows(corpus_pipeline.run(spark, sample_dir).orderBy("start"))
    ordered_ids = [row[0] for row in token_index]
    assert sorted(row[0] for row in mixed) == sorted(ordered_ids) != ordered_ids
    assert token_index == build_token_index(
        [(doc_id, texts[doc_id]) for doc_id in ordered_ids]
    )


@pytest.mark.parametrize("partitions", [4, 7])
def test_encoding_preserves_mixture_order_regardless_of_partitioning(
    spark, sample_dir, partitions
):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    expected = collect_rows(mix_sources(docs_df).select("document.doc_id"))
    with configured(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        mixture_df = scratch_table(
            corpus_pipeline.mix(spark, docs_df, sample_dir).repartition(partitions)
        )
        assert (
            collect_rows(
                corpus_pipeline.encode(spark, mixture_df, sample_dir)
                .orderBy("start")
                .select("doc_id")
            )
            == expected
        )


def test_every_stage_handles_edge_case_rows(spark, frame, sample_dir):
    long_row = (50, text(generate_words(1, 30_000)), "en", "web")
    edge_cases = list(enumerate(EDGE_CASE_TEXTS))
    rows = [
        *((doc_id, body, None, None) for doc_id, body in edge_cases),
        (None,) * 4,
        long_row,
        long_row,
    ]
    docs_df = with_conflicting_columns(
        frame(rows, DOCS_SCHEMA),
        "kept",
        "class_id",
        "copy",
        "start",
        "n_copies",
        "shuffle_key",
    )
    *stage_outputs, token_index = run_in_parallel(
        lambda stage: collect_rows(stage[1](spark, docs_df, sample_dir)),
        corpus_pipeline.STAGES,
    )
    assert {row[4:] for output in stage_outputs for row in output} == {
        collect_rows(docs_df)[0][4:]
    }
    filtered, deduped, decontaminated, mixed = (
        [row[:4] for row in output] for output in stage_outputs
    )
    assert_same_rows(filtered, [long_row, long_row])
    assert_same_rows(
        deduped,
        [
            long_row,
            *(
                rows[doc_id]
                for doc_id in {row[1] for row in find_jaccard_clusters(edge_cases)}
            ),
        ],
    )
    assert_same_rows(decontaminated, [row for row in rows if row[0] is not None])
    assert mixed == [row for row, *_ in build_mixture(rows)]
    assert_same_rows(
        *(
            [(row[0], *row[2:]) for row in index]
            for index in (token_index, build_token_index([row[:2] for row in rows]))
        )
    )


def test_empty_input(spark, frame, sample_dir):
    assert (
        list(collect_stage_outputs(spark, frame([], DOCS_SCHEMA), sample_dir))
        == [[]] * 5
    )
