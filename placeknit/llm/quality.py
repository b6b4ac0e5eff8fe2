"""Quality filters with per-stratum cutoffs, calibrated on labelled documents to bound the false rejection rate."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeknit.llm.documents import sanitized_text, exclude_keys
from placeknit.llm.risk_control import RiskLimit, select_certified_cutoffs
from placeknit.llm.text_signals import text_signals
from placeknit.operators.joins import look_up
from placeknit.operators.lineage import optimizer_barrier, scratch_table

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


@dataclass(frozen=True)
class Rule:
    """Rejects a text when the ratio of two :func:`text_signals` exceeds the cutoff selected from ``cutoffs``."""

    name: str
    count: str
    per: str
    cutoffs: tuple[float, ...]

    def value(self) -> Column:
        return F.col(self.count) / F.greatest(self.per, F.lit(1))


RULES = (
    Rule("symbols", "n_symbols", "n_words", (0.1, 0.3, 1.0, 2.0)),
    Rule("repeated_lines", "n_dup_lines", "n_words", (0.03, 0.06, 0.12, 0.25)),
    Rule("capitals", "n_capitals", "word_chars", (0.2, 0.35, 0.5, 0.7)),
    Rule("non_letters", "n_non_letters", "word_chars", (0.2, 0.3, 0.45, 0.6)),
    Rule("word_length", "word_chars", "n_words", (10, 14, 20, 30)),
)


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
    limit: RiskLimit = RiskLimit(),
) -> DataFrame:
    """Return ``doc_id``, :func:`text_signals`, ``base_failed``, ``kept``, ``failed_rules`` and ``cutoffs`` per row.

    The fixed base rules reject texts with fewer than ``MIN_WORDS`` words, including null and empty texts, or with
    more than ``MAX_REPEAT_PERCENT`` of their words in repeated windows. The remaining texts are checked against their
    stratum's cutoffs from :func:`select_certified_cutoffs`, so ``limit`` applies to good texts that pass the base
    rules. A value equal to its cutoff passes. Strata with too few labels for a guarantee use only the base rules.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good) and should cover a random sample. Null labels are ignored,
    and a document with conflicting labels counts as good. Null is treated as its own stratum. Rows with null or
    duplicate ids are evaluated independently, and duplicate rows count once during calibration. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    return _compute_verdicts(docs, labels, stratum, rules, limit).drop("row_key")


def keep_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
    limit: RiskLimit = RiskLimit(),
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all input columns."""
    rejected = _compute_verdicts(docs, labels, stratum, rules, limit).filter(
        ~F.col("kept")
    )
    return exclude_keys(docs, _row_key(stratum), rejected.select("row_key"))


def _row_key(stratum: str) -> Column:
    """Build a key that distinguishes rows whose results may differ, even if they share an id."""
    return F.struct(
        "doc_id", F.xxhash64("text", stratum, F.col(stratum).isNull()).alias("content")
    )


def _compute_verdicts(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str,
    rules: Sequence[Rule],
    limit: RiskLimit,
) -> DataFrame:
    # Wrap the stratum in an array to make it a null-safe join key.
    keyed = docs.select(
        "doc_id",
        _row_key(stratum).alias("row_key"),
        F.array(stratum).alias("stratum"),
        sanitized_text(),
    )
    with_signals = keyed.withColumn(
        "signals", optimizer_barrier(text_signals(F.col("text")))
    )
    signals = scratch_table(
        with_signals.select("doc_id", "row_key", "stratum", "signals.*")
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )

    doc_labels = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.bool_or(F.col("quality").cast("int") == 1).alias("is_good")
    )
    rule_values = [rule.value().alias(rule.name) for rule in rules]
    holdout = look_up(
        signals.filter(~base_failed).select("doc_id", "stratum", *rule_values),
        doc_labels,
        ["doc_id"],
    ).distinct()
    stratum_cutoffs = select_certified_cutoffs(
        holdout, {rule.name: rule.cutoffs for rule in rules}, limit
    )

    failures = {
        rule.name: F.coalesce(rule.value() > F.col("cutoffs")[rule.name], F.lit(False))
        for rule in rules
    }
    return look_up(
        signals, stratum_cutoffs.select("stratum", "cutoffs"), ["stratum"], "left"
    ).select(
        *signals.drop("stratum").columns,
        base_failed.alias("base_failed"),
        (~reduce(operator.or_, failures.values(), base_failed)).alias("kept"),
        F.array_compact(
            F.array(*(F.when(failed, name) for name, failed in failures.items()))
        ).alias("failed_rules"),
        "cutoffs",
    )
