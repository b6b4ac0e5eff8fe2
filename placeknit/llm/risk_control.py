"""Cutoff selection with a guaranteed bound on false rejections, using Learn then Test (Angelopoulos et al., 2021).

The candidate grid is fixed before any label is seen: every combination of one cutoff, or none, per rule. In each
stratum, an exact binomial test on the rows labelled good certifies the candidates whose false rejection rate is
within the limit. With a Bonferroni correction over all candidates and strata, these results hold simultaneously at
the stated confidence, so choosing any certified candidate preserves the guarantee.

The correction is weighted: candidates with one active rule share the same total error budget as those with two, and
so on. There are few simple candidates, so they need the fewest labels.

Only built-in Spark expressions are used.
"""

import math
import operator
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeknit.operators.lineage import optimizer_barrier, scratch_table


@dataclass(frozen=True)
class RiskLimit:
    """An upper bound on the ``false_rejection`` rate of good rows, holding for all strata at this ``confidence``."""

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0.5 <= self.confidence < 1):
            raise ValueError(
                "the share must lie in (0, 1) and the confidence in [0.5, 1)"
            )


def select_certified_cutoffs(
    holdout: DataFrame, rules: Mapping[str, Sequence[float]], limit: RiskLimit
) -> DataFrame:
    """Select the certified ``cutoffs`` with the fewest misclassifications per ``stratum``; ties go to the least strict.

    ``holdout`` is a random sample of rows with ``stratum``, ``is_good`` and one column per rule. ``rules`` maps
    each rule to its candidate cutoffs; a value above the chosen cutoff rejects the row. A null cutoff rejects nothing.
    All cutoffs are null for a stratum with too few good rows to certify any. ``n_good``, ``most_good_rejected``,
    ``n_good_rejected`` and ``n_bad_rejected`` are the supporting statistics for each selection.
    """
    grids = {
        name: [None, *sorted(map(float, cutoffs), reverse=True)]
        for name, cutoffs in rules.items()
    }
    counts_by_n_active = Counter(
        len(rules) - candidate.count(None) for candidate in product(*grids.values())
    )

    # Rows that pass the same cutoffs have the same outcome under every candidate, so pre-aggregate them to counts.
    passed = [
        sum((F.col(name) <= cutoff).cast("int") for cutoff in grids[name][1:]).alias(
            name
        )
        for name in grids
    ]
    counts = F.count_if("is_good").alias("good"), F.count_if(~F.col("is_good")).alias(
        "bad"
    )
    label_counts = scratch_table(holdout.groupBy("stratum", *passed).agg(*counts))

    strata = label_counts.groupBy("stratum").agg(F.sum("good").alias("n_good"))
    error_budget = (1 - limit.confidence) / (len(rules) * max(1, strata.count()))
    alphas = [
        error_budget / counts_by_n_active[n_active]
        for n_active in range(1, len(rules) + 1)
    ]
    # The candidate with no active rules rejects nothing, so it needs no test.
    failure_limits = F.array(
        F.lit(0),
        *(
            max_allowed_failures(F.col("n_good"), limit.false_rejection, alpha)
            for alpha in alphas
        ),
    )
    strata = strata.withColumn("allowances", optimizer_barrier(failure_limits))

    indices = _decode_cutoff_indices(
        F.col("candidate"), {name: len(grid) for name, grid in grids.items()}
    )
    is_rejected = reduce(
        operator.or_, (index > F.col(name) for name, index in indices.items())
    )
    candidates = F.explode(F.sequence(F.lit(0), F.lit(counts_by_n_active.total() - 1)))
    trials = label_counts.join(strata, "stratum").withColumn("candidate", candidates)
    outcomes = trials.groupBy(*strata.columns, "candidate").agg(
        *(
            F.sum(F.when(is_rejected, F.col(label)).otherwise(0)).alias(
                f"n_{label}_rejected"
            )
            for label in ("good", "bad")
        )
    )

    cutoffs = F.struct(
        *(F.lit(grids[name])[index].alias(name) for name, index in indices.items())
    ).alias("cutoffs")
    sort_key = F.struct(
        F.col("n_good_rejected") - F.col("n_bad_rejected"),
        sum(indices.values()),
        "candidate",
    )
    best = F.min_by(
        F.struct("most_good_rejected", "n_good_rejected", "n_bad_rejected", cutoffs),
        sort_key,
    )
    max_failures = F.col("allowances")[
        sum((index > 0).cast("int") for index in indices.values())
    ]
    certified = outcomes.withColumn("most_good_rejected", max_failures).filter(
        F.col("n_good_rejected") <= max_failures
    )
    return (
        certified.groupBy("stratum", "n_good")
        .agg(best.alias("choice"))
        .select("stratum", "n_good", "choice.*")
    )


def max_allowed_failures(trials: Column, rate: float, alpha: float) -> Column:
    """Return the largest k with P(X <= k) <= ``alpha`` for X ~ Binomial(``trials``, ``rate``), or -1 if none exists.

    The tail is summed term by term in log space to avoid underflow for any number of trials.
    """

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = acc["term"] + F.log((trials - k) / (k + 1) * (rate / (1 - rate)))
        log_cdf = F.greatest(log_pmf, acc["tail"]) + F.log1p(
            F.exp(-F.abs(log_pmf - acc["tail"]))
        )
        max_k = F.when(acc["tail"] <= math.log(alpha), k).otherwise(acc["most"])
        return F.struct(
            log_pmf.alias("term"), log_cdf.alias("tail"), max_k.alias("most")
        )

    log_p_zero = trials * math.log1p(-rate)
    initial = F.struct(
        log_p_zero.alias("term"),
        log_p_zero.alias("tail"),
        F.lit(-1).cast("long").alias("most"),
    )
    return F.aggregate(F.sequence(F.lit(0), F.floor(trials * rate)), initial, add_term)[
        "most"
    ]


def _decode_cutoff_indices(
    candidate: Column, grid_sizes: Mapping[str, int]
) -> dict[str, Column]:
    """Decode a mixed-radix candidate number into an index into each rule's cutoff grid."""
    indices, stride = {}, 1
    for name, size in grid_sizes.items():
        indices[name] = (F.floor(candidate / stride) % size).cast("int")
        stride *= size
    return indices
