"""Reference implementations of the learning queries that have deterministic results."""

import math
from collections import Counter
from fractions import Fraction

from tests.brute_force.reports import blocking_quality, shares_blocking_key
from tests.brute_force.values import group_by, safe_divide, meets_threshold, score


def f1(pairs):
    """Compute the F1 score from (prediction, label) pairs."""
    pairs = list(pairs)
    return safe_divide(2 * sum(map(all, pairs)), sum(map(sum, pairs))) or 0.0


def learned_thresholds(data):
    labelled_pairs = [pair for pair in data.reviewed if pair[2] is not None]
    result = []
    for source, pairs in group_by(
        labelled_pairs, lambda pair: pair[0].source_system
    ).items():
        train, test = (
            [
                (score(r.key, m.key), label)
                for r, m, label in pairs
                if (r.row_id % 5 == 0) == is_holdout
            ]
            for is_holdout in (False, True)
        )
        if train:
            train_f1, threshold = max(
                (f1((s >= t, label) for s, label in train), t) for t in range(50, 101)
            )
            test_f1 = f1((s >= threshold, label) for s, label in test) if test else None
            result.append((source, threshold, len(train), len(test), train_f1, test_f1))
    return result


def learned_word_variants(data):
    master_rows_by_variant = {}
    for r, m, label in data.reviewed:
        for field in ("name", "address"):
            incoming_tokens, master_tokens = (
                (getattr(row, field) or "").split() for row in (r, m)
            )
            mismatches = [
                sorted(pair)
                for pair in zip(incoming_tokens, master_tokens)
                if pair[0] != pair[1]
            ]
            if (
                label
                and len(incoming_tokens) == len(master_tokens) >= 2
                and len(mismatches) == 1
            ):
                master_rows_by_variant.setdefault((field, *mismatches[0]), []).append(
                    m.master_row
                )
    return [
        (*variant, len(rows), len(set(rows)))
        for variant, rows in master_rows_by_variant.items()
        if len(set(rows)) >= 2
    ]


def learned_blocking_rules(data):
    costs = dict(sorted(row[:2] for row in blocking_quality(data)))
    true_matches = uncovered = [(r, m) for r, m, label in data.reviewed if label]
    result = []
    while gains := {
        rule: gain
        for rule in costs
        if (gain := sum(shares_blocking_key(rule, *pair) for pair in uncovered))
    }:
        rule = max(gains, key=lambda name: Fraction(gains[name], costs[name]))
        uncovered = [pair for pair in uncovered if not shares_blocking_key(rule, *pair)]
        result.append(
            (
                len(result) + 1,
                rule,
                costs[rule],
                gains[rule],
                1 - len(uncovered) / len(true_matches),
            )
        )
    return result


def agreement_weights(data):
    pattern_counts = Counter(
        (
            meets_threshold(r.name, m.name, 80),
            meets_threshold(r.address, m.address, 85),
            bool(r.cell) and r.cell == m.cell,
        )
        for r in data.incoming
        for m in data.zips.get(r.zip, [])
    )

    def compute_posterior(pattern):
        match_likelihood, non_match_likelihood = (
            math.prod(p if agrees else 1 - p for agrees, p in zip(pattern, probs))
            for probs in (m_probs, u_probs)
        )
        return (
            prior
            * match_likelihood
            / (prior * match_likelihood + (1 - prior) * non_match_likelihood)
        )

    def clip_probability(value):
        return min(max(value, 0.000001), 0.999999)

    def estimate_agreement_probs(weights):
        return [
            clip_probability(
                sum(w for pattern, w in weights.items() if pattern[k])
                / sum(weights.values())
            )
            for k in range(3)
        ]

    prior, m_probs, u_probs = 0.1, [0.9] * 3, [0.1] * 3
    for _ in range(20 if pattern_counts else 0):
        matches = {
            pattern: count * compute_posterior(pattern)
            for pattern, count in pattern_counts.items()
        }
        non_matches = {
            pattern: count - matches[pattern]
            for pattern, count in pattern_counts.items()
        }
        prior, m_probs, u_probs = (
            clip_probability(sum(matches.values()) / pattern_counts.total()),
            estimate_agreement_probs(matches),
            estimate_agreement_probs(non_matches),
        )
    return [
        (*pattern, count, compute_posterior(pattern))
        for pattern, count in pattern_counts.items()
    ]
