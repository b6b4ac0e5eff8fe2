import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, product, takewhile

import pytest
from pyspark.sql import functions as F

from placeknit.llm.quality import Rule, evaluate_quality, keep_quality
from placeknit.llm.queries import read_corpus_table, quality_verdicts
from placeknit.llm.risk_control import (
    RiskLimit,
    select_certified_cutoffs,
    max_allowed_failures,
)
from tests.llm.brute_force import compute_base_signals
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_in_plan,
    generate_words,
    text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

DOCS_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, quality int"
BASE_SIGNAL_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_sample_matches_brute_force_without_python_udfs(spark, sample, sample_dir):
    expected = [
        (doc_id, *compute_base_signals(body))
        for doc_id, body in sample("documents", "doc_id", "text")
    ]
    assert_no_python_in_plan(
        spark,
        lambda: assert_same_rows(
            quality_verdicts(spark, sample_dir)[BASE_SIGNAL_COLUMNS].collect(), expected
        ),
    )


def test_calibrated_cutoffs_generalize_to_holdout(spark, data_root):
    docs_df, labels_df = (
        read_corpus_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    is_calibration = F.col("doc_id") % 2 == 0
    quality_df = evaluate_quality(
        docs_df.filter("lang = 'en'"), labels_df.filter(is_calibration)
    ).filter(~F.col("base_failed"))
    holdout_df = quality_df.join(labels_df.filter(~is_calibration), "doc_id")
    pass_rates = dict(
        holdout_df.groupBy("quality").agg(F.expr("avg(int(kept))")).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_only_base_rules_apply_to_edge_cases_without_labels(frame):
    rng = random.Random(0)
    repeated_words = generate_words(1, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        *(text(["la"] * count) for count in (7, 8, 9)),
        *(text(generate_words(2, count)) for count in (19, 20, 100_000)),
        *(
            text(repeated_words, generate_words(3, gap), repeated_words)
            for gap in (69, 70, 30_000)
        ),
        *(
            "".join(
                rng.choices(["a ", "b ", "a\n", " \n", "#\r\n"], [9, 4, 2, 1, 1], k=90)
            )
            for _ in range(60)
        ),
    ]
    docs = [
        (None if i % 9 == 0 else i // 2, body, None) for i, body in enumerate(texts)
    ]
    quality_df = evaluate_quality(frame(docs, DOCS_SCHEMA), frame([], LABELS_SCHEMA))
    expected = [
        (doc_id, *(signals := compute_base_signals(body)), not signals[-1])
        for doc_id, body, _ in docs
    ]
    assert_same_rows(
        collect_rows(quality_df.select(*BASE_SIGNAL_COLUMNS, "kept")), expected
    )


def test_cutoffs_are_calibrated_per_stratum(frame, large_cluster):
    def generate_text(seed, has_symbols):
        return (" | " if has_symbols else " ").join(generate_words(seed, 30))

    # Tabular text is labeled low quality in the null stratum and high quality in "tables". "rare" has too few labels to calibrate.
    stratum_sizes = {None: 400, "tables": 400, "rare": 20}
    doc_specs = [
        (lang, i % 10 == 0)
        for lang, count in stratum_sizes.items()
        for i in range(count)
    ]
    rows = [
        (doc_id, generate_text(doc_id, has_symbols), lang)
        for doc_id, (lang, has_symbols) in enumerate(doc_specs)
    ]
    labels = [
        (doc_id, int(lang == "tables" or not has_symbols))
        for doc_id, (lang, has_symbols) in enumerate(doc_specs)
    ]
    rows += [
        (None, generate_text(0, has_symbols), lang)
        for lang in stratum_sizes
        for has_symbols in (False, True)
    ]
    labels += [(1, 0), (2, None), (None, 1), (10**9, 0), *labels[:5]]

    docs_df = with_conflicting_columns(
        frame(rows, DOCS_SCHEMA), "kept", "stratum", "n_words", "quality"
    )
    filtered_df = keep_quality(
        docs_df, with_conflicting_columns(frame(labels, LABELS_SCHEMA), "text", "lang")
    )
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        [row[:3] for row in collect_rows(filtered_df)],
        [row for row in rows if row[2] or "|" not in row[1]],
    )


def test_cutoffs_and_filter_results_match_grid_search(frame):
    rng = random.Random(1)
    cutoff_grid = {"symbols": (0.9, 0.7, 0.5, 0.3), "length": (9.0, 8.0, 7.0)}
    rows, labels = [], []
    for doc_id in range(1_500):
        n_symbols = rng.randrange(30)
        padding = rng.randrange(90)
        body = text(generate_words(doc_id, 28), ["#" * n_symbols + "x" * padding + "."])
        rows.append((doc_id, body, rng.choice(["big"] * 20 + ["small"] * 5 + [None])))
        labels.append((doc_id, int(n_symbols + padding / 5 + rng.gauss(0, 4) < 24)))
    ratios = [
        (
            (signals := compute_base_signals(body))[2] / signals[0],
            signals[1] / signals[0],
        )
        for _, body, _ in rows
    ]
    candidates = list(
        product(*(enumerate([math.inf, *cutoffs]) for cutoffs in cutoff_grid.values()))
    )

    def count_active_rules(candidate):
        return sum(index > 0 for index, _ in candidate)

    def is_rejected(candidate, doc_id):
        return any(
            ratio > cutoff for ratio, (_, cutoff) in zip(ratios[doc_id], candidate)
        )

    def sort_key(candidate, lang):
        confusion = Counter(
            (label, is_rejected(candidate, doc_id))
            for doc_id, label in labels
            if rows[doc_id][2] == lang
        )
        n_good = confusion[1, True] + confusion[1, False]
        n_false_rejects = confusion[1, True]
        p_value = sum(
            math.comb(n_good, k) * 0.1**k * 0.9 ** (n_good - k)
            for k in range(n_false_rejects + 1)
        )
        alpha = (
            0.05
            / 3
            / len(cutoff_grid)
            / sum(
                count_active_rules(other) == count_active_rules(candidate)
                for other in candidates
            )
        )
        indices = [index for index, _ in candidate]
        return (
            count_active_rules(candidate) > 0 and p_value > alpha,
            n_false_rejects - confusion[0, True],
            sum(indices),
            indices[::-1],
        )

    best_by_lang = {
        lang: min(candidates, key=lambda candidate: sort_key(candidate, lang))
        for lang in ("big", "small", None)
    }
    rules = [
        Rule(name, count_col, "n_words", cutoff_grid[name])
        for name, count_col in zip(cutoff_grid, ("n_symbols", "word_chars"))
    ]
    quality_df = evaluate_quality(
        frame(rows, DOCS_SCHEMA),
        frame(labels, LABELS_SCHEMA),
        rules=rules,
        limit=RiskLimit(0.1),
    )
    assert_same_rows(
        collect_rows(quality_df["doc_id", "kept"]),
        [(i, not is_rejected(best_by_lang[lang], i)) for i, _, lang in rows],
    )
    assert (
        count_active_rules(best_by_lang["big"])
        > count_active_rules(best_by_lang[None])
        == 0
    )


def test_empty_input(frame):
    assert (
        collect_rows(
            evaluate_quality(frame([], DOCS_SCHEMA), frame([(1, 1)], LABELS_SCHEMA))
        )
        == []
    )


def test_binomial_bound_is_exact(frame):
    def compute_exact_bound(trials):
        rate = Fraction(1, 20)
        cdf = accumulate(
            math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
            for k in range(trials + 1)
        )
        return len(list(takewhile(lambda p: p <= Fraction(1, 1000), cdf))) - 1

    sample_sizes = [0, 1, 134, 135, 500, 2_000]
    bounds_df = frame(
        [(size,) for size in [*sample_sizes, 10**6]], "n bigint"
    ).select(max_allowed_failures(F.col("n"), 0.05, 0.001))
    *small_n_bounds, large_n_bound = (bound for (bound,) in collect_rows(bounds_df))
    assert small_n_bounds == list(
        map(compute_exact_bound, sample_sizes)
    ) and small_n_bounds[2:4] == [-1, 0]
    assert large_n_bound == pytest.approx(50_000 - 3.09 * math.sqrt(47_500), abs=5)


def test_risk_limit_holds_per_stratum_even_if_stricter_cutoffs_are_more_accurate(frame):
    # Values in good rows are uniformly distributed, so cutoffs a and b retain a good row with probability exactly a * b.
    rng = random.Random(0)
    cutoffs = [1 - step / 50 for step in range(1, 12)]
    rows = [
        (stratum, is_good, *(rng.uniform(0 if is_good else 0.75, 1) for _ in "ab"))
        for stratum in range(60)
        for is_good in [True, False] * 400
    ]
    holdout_df = frame(rows, "stratum int, is_good boolean, a double, b double")
    selected = select_certified_cutoffs(
        holdout_df, {"a": cutoffs, "b": cutoffs}, RiskLimit(0.2, 0.95)
    ).collect()
    risks = [1 - (row.cutoffs.a or 1) * (row.cutoffs.b or 1) for row in selected]
    assert len(risks) == 60 and min(risks) > 0.05 and max(risks) <= 0.2
