import pytest

from placeknit.llm import decontamination
from placeknit.llm.decontamination import drop_contaminated, find_contamination
from placeknit.llm.queries import benchmark_leaks
from placeknit.llm.statements import BENCHMARK_LEAKS_SQL
from tests.llm.brute_force import contamination
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_no_python_in_plan,
    apply_random_edits,
    generate_words,
    text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def test_sample_matches_brute_force_without_python_udfs(
    spark, sample, sample_dir, by_sql
):
    expected = contamination(
        sample("documents", "doc_id", "text"), sample("benchmark", "item_id", "text")
    )
    assert expected
    assert_no_python_in_plan(
        spark,
        lambda: assert_same_rows(
            benchmark_leaks(spark, sample_dir).collect(), expected
        ),
    )
    assert_same_rows(by_sql(BENCHMARK_LEAKS_SQL), expected)


def test_finds_contamination_across_item_and_document_sizes(frame, large_cluster):
    questions = [generate_words(size, size) for size in (3, 5, 9, 14, 54, 300, 2_000)]
    items = [
        *enumerate(map(text, questions)),
        (20, None),
        (21, "?!"),
        (None, text(questions[3])),
    ]
    items += [
        (30 + n, text(questions[4], generate_words(30 + n, n))) for n in range(1, 6)
    ]
    texts = [
        *(
            text(generate_words(7, padding), question, generate_words(8, padding))
            for question in questions
            for padding in (0, 40, 20_000)
        ),
        *(
            text(apply_random_edits(question, n, n), generate_words(9, 500))
            for question in questions[4:]
            for n in range(1, 90, 4)
        ),
        *(text(questions[4][:prefix_length]) for prefix_length in (43, 44)),
        *[text(questions[3]).title().replace(" ", ",\n")] * 40,
        *EDGE_CASE_TEXTS,
    ]
    docs = list(enumerate(texts))
    expected = contamination(docs, items)
    assert 0.8 in [row[-1] for row in expected]
    assert_same_rows(
        collect_rows(
            find_contamination(
                frame(docs * 2, DOCS_SCHEMA), frame(items * 2, ITEMS_SCHEMA)
            )
        ),
        expected,
    )


def test_shared_prompt_adds_no_candidates_and_texts_reach_verification_once(
    frame, monkeypatch
):
    prompt = generate_words(1, 9)
    items = [(n, text(prompt, generate_words(10 + n, 20))) for n in range(500)]
    docs = [
        (n, text(generate_words(1_000 + n, 30), prompt, generate_words(2_000 + n, 30)))
        for n in range(200)
    ]
    docs.append((200, " ".join(body for _, body in items[:50])))
    candidates = []
    original_verify = decontamination._verified
    monkeypatch.setattr(
        decontamination,
        "_verified",
        lambda *args: candidates.extend(args[0].collect()) or original_verify(*args),
    )
    assert_same_rows(
        collect_rows(
            find_contamination(frame(docs, DOCS_SCHEMA), frame(items, ITEMS_SCHEMA))
        ),
        contamination(docs, items),
    )
    ids_with_text = [row.doc_id for row in candidates if row.text]
    assert (
        200 in ids_with_text
        and len(set(ids_with_text)) == len(ids_with_text) < 50
        and len(candidates) < 200
    )


def test_preserves_uncontaminated_rows(frame):
    question = text(generate_words(1, 20))
    rows = [(1, question), (2, "clean"), (2, "clean"), (3, None), (None, question)]
    docs_df = with_conflicting_columns(
        frame(rows, DOCS_SCHEMA), "item_id", "item", "words"
    )
    clean_df = drop_contaminated(
        docs_df,
        with_conflicting_columns(
            frame([(0, question)], ITEMS_SCHEMA), "doc_id", "words"
        ),
    )
    assert clean_df.columns == docs_df.columns
    assert_same_rows([row[:2] for row in collect_rows(clean_df)], rows[1:4])


@pytest.mark.parametrize("docs, items", [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_tables(frame, docs, items):
    assert (
        collect_rows(
            find_contamination(frame(docs, DOCS_SCHEMA), frame(items, ITEMS_SCHEMA))
        )
        == []
    )
