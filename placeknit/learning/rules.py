"""Thresholds, word variants and blocking rules learned from reviewed pairs."""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeknit.functions.text import words
from placeknit.operators.evaluation import (
    compute_blocking_costs,
    compute_blocking_coverage,
    field_score,
    get_majority_verdicts,
    join_pair_rows,
)
from placeknit.operators.ranking import first_per_key
from placeknit.operators.totals import unpivot_cases, total

_RULE_ORDER_SCHEMA = pa.schema(
    {
        "step": pa.int32(),
        "rule_name": pa.string(),
        "pairs": pa.int64(),
        "new_true_pairs": pa.int64(),
        "total_recall": pa.float64(),
    }
)


def is_held_out() -> Column:
    """Return whether a row is in the holdout set, which contains every fifth incoming row and all its pairs."""
    return F.col("row_id") % 5 == 0


def learn_thresholds(
    incoming: DataFrame, master: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Find the integer match-key threshold (50-100) that maximizes F1 per source system, and report its holdout F1."""
    pairs = join_pair_rows(
        get_majority_verdicts(reviews).filter(F.col("verdict").isNotNull()),
        incoming.select("row_id", "source_system", "match_key"),
        master.select("master_row", "match_key"),
    )
    score = F.floor(field_score("match_key")).alias("score")
    scored = pairs.select(
        "incoming.source_system", is_held_out().alias("held_out"), "verdict", score
    )
    histogram = scored.groupBy(*scored.columns).count()
    predicted = F.col("score") >= F.col("threshold")
    verdict = F.col("verdict")
    held_out = F.col("held_out")

    def count_pairs(condition: Column) -> Column:
        return total(F.when(condition, F.col("count")))

    def compute_f1(in_split: Column) -> Column:
        f1 = F.try_divide(
            2 * count_pairs(in_split & predicted & verdict),
            count_pairs(in_split & predicted) + count_pairs(in_split & verdict),
        )
        return F.when(count_pairs(in_split) > 0, F.coalesce(f1, F.lit(0.0)))

    threshold_grid = histogram.withColumn(
        "threshold", F.explode(F.sequence(F.lit(50), F.lit(100)))
    )
    metrics = threshold_grid.groupBy("source_system", "threshold").agg(
        count_pairs(~held_out).alias("train_pairs"),
        count_pairs(held_out).alias("test_pairs"),
        compute_f1(~held_out).alias("train_f1"),
        compute_f1(held_out).alias("test_f1"),
    )
    trained = metrics.filter(F.col("train_pairs") > 0)
    return first_per_key(
        trained, ["source_system"], [-F.col("train_f1"), -F.col("threshold")]
    )


def learn_word_variants(
    incoming: DataFrame, master: DataFrame, reviews: DataFrame, min_masters: int = 2
) -> DataFrame:
    """Find interchangeable words from confirmed matches whose names or addresses differ in exactly one word."""
    fields = ("name", "address")
    confirmed = get_majority_verdicts(reviews).filter("verdict")
    pairs = join_pair_rows(
        confirmed,
        incoming.select("row_id", *fields),
        master.select("master_row", *fields),
    )
    per_field = unpivot_cases(
        "field",
        {field: {"a": f"incoming.{field}", "b": f"master.{field}"} for field in fields},
    )
    texts = pairs.select("master_row", per_field)
    aligned = texts.withColumns({side: words(F.col(side)) for side in "ab"})
    aligned = aligned.filter(
        (F.array_size("a") == F.array_size("b")) & (F.array_size("a") >= 2)
    )
    mismatches = aligned.withColumn(
        "places",
        F.filter(
            F.arrays_zip("a", "b"), lambda word_pair: word_pair["a"] != word_pair["b"]
        ),
    )
    variants = mismatches.filter(F.array_size("places") == 1).select(
        "field", "master_row", F.inline("places")
    )
    return (
        variants.groupBy(
            "field",
            F.least("a", "b").alias("word_a"),
            F.greatest("a", "b").alias("word_b"),
        )
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_distinct("master_row").alias("n_masters"),
        )
        .filter(F.col("n_masters") >= min_masters)
    )


def learn_blocking_order(
    incoming: DataFrame, master: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Order the blocking rules greedily by newly covered true pairs per candidate pair generated.

    Spark aggregates the tables to one cost per rule and one count per set of rules. The greedy selection
    runs on the driver over these values, of which there are at most 135.
    """
    costs = dict(compute_blocking_costs(incoming, master).collect())
    uncovered = compute_blocking_coverage(incoming, master, reviews).collect()
    num_true_pairs = sum(count for _, count in uncovered)
    num_covered = 0
    steps = []
    while candidate_rules := sorted({rule for rules, _ in uncovered for rule in rules}):
        gains = {
            rule: sum(count for rules, count in uncovered if rule in rules)
            for rule in candidate_rules
        }
        best_rule = max(
            candidate_rules, key=lambda rule: Fraction(gains[rule], costs[rule])
        )
        num_covered += gains[best_rule]
        steps.append(
            dict(
                zip(
                    _RULE_ORDER_SCHEMA.names,
                    (
                        len(steps) + 1,
                        best_rule,
                        costs[best_rule],
                        gains[best_rule],
                        num_covered / num_true_pairs,
                    ),
                )
            )
        )
        uncovered = [
            (rules, count) for rules, count in uncovered if best_rule not in rules
        ]
    return incoming.sparkSession.createDataFrame(
        pa.Table.from_pylist(steps, _RULE_ORDER_SCHEMA)
    )
