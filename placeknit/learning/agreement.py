"""Unsupervised estimation of match probabilities with the Fellegi-Sunter (1969) mixture model.

The model needs the number of pairs within a ZIP that agree on name, address and coordinates. Nearly all
pairs agree on nothing, so they are never materialized. Block sizes and similarity joins on distinct values
count the pairs that agree on *at least* certain fields, and inclusion-exclusion gives the exact counts.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeknit.functions.similarity import indel_score
from placeknit.operators.cascade import ADDRESS_IN_ZIP, GEO_CELL
from placeknit.operators.evaluation import blocking_keys
from placeknit.operators.lineage import checkpoint
from placeknit.operators.similarity_join import Tier, similar_pairs
from placeknit.operators.totals import union_sides

FLAGS = ("name_agrees", "address_agrees", "cell_agrees")

_BLOCKING_KEYS = ("in_cell", "block")
_NAME_TIER = Tier("name", "name", GEO_CELL.threshold, _BLOCKING_KEYS)
_ADDRESS_TIER = Tier("address", "address", ADDRESS_IN_ZIP.threshold, _BLOCKING_KEYS)
# If both name and address agree, the match key scores at least the lower of the two thresholds.
_MATCH_KEY_TIER = Tier(
    "both",
    "match_key",
    min(_NAME_TIER.threshold, _ADDRESS_TIER.threshold),
    _BLOCKING_KEYS,
)

_MIN_PROBABILITY = 0.000001


def agreement_weights(
    incoming: DataFrame, candidates: DataFrame, iterations: int = 20
) -> DataFrame:
    """Return the number of ``pairs`` and the ``match_probability`` for each observed combination of ``FLAGS``."""
    counts = count_agreements(incoming, candidates)
    patterns = np.argwhere(counts > 0).astype(bool)
    pair_counts = counts[counts > 0]
    probability = (
        _fit_mixture(patterns, pair_counts, iterations)
        if len(pair_counts)
        else np.zeros(0)
    )
    result = {
        **dict(zip(FLAGS, patterns.T)),
        "pairs": pair_counts,
        "match_probability": probability,
    }
    return incoming.sparkSession.createDataFrame(pa.table(result))


def count_agreements(incoming: DataFrame, candidates: DataFrame) -> np.ndarray:
    """Count same-ZIP pairs for each combination of the three ``FLAGS``, as a 2 x 2 x 2 array."""
    value_counts = checkpoint(_count_distinct_values(incoming, candidates))
    is_master = F.col("side") == "master"
    counts = np.zeros((2, 2, 2), np.int64)

    side_counts = [
        F.sum(F.when(side, F.col("rows"))) for side in (is_master, ~is_master)
    ]
    blocks = (
        value_counts.filter(F.col("match_key").isNotNull())
        .groupBy(*_BLOCKING_KEYS)
        .agg((side_counts[0] * side_counts[1]).alias("pairs"))
    )
    for in_cell, num_pairs in blocks.dropna().groupBy("in_cell").sum("pairs").collect():
        counts[0, 0, in_cell] = num_pairs

    master_values = value_counts.filter(is_master).withColumnsRenamed(
        {"rows": "their_rows", "parts": "their_parts"}
    )
    similar_df = similar_pairs(
        value_counts.filter(~is_master),
        master_values,
        [_NAME_TIER, _ADDRESS_TIER, _MATCH_KEY_TIER],
        ["their_rows", "their_parts"],
    )
    for tier in (_NAME_TIER, _ADDRESS_TIER):
        score = indel_score(F.col("parts")[tier.text], F.col("their_parts")[tier.text])
        similar_df = similar_df.filter(
            F.col("parts").isNull() | (score >= tier.threshold)
        )
    agreement_counts = similar_df.groupBy("match_type", "in_cell").agg(
        F.sum(F.col("rows") * F.col("their_rows"))
    )
    for label, in_cell, num_pairs in agreement_counts.collect():
        counts[
            int(label != _ADDRESS_TIER.label), int(label != _NAME_TIER.label), in_cell
        ] = num_pairs

    # Index 0 currently holds the marginal total. Subtract the agreeing pairs to leave those that disagree.
    for axis in range(len(FLAGS)):
        axis_view = counts.swapaxes(0, axis)
        axis_view[0] -= axis_view[1]
    return counts


def _count_distinct_values(incoming: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count the ``rows`` for each distinct name, address and name-address combination, per side and ZIP or cell."""
    keys = blocking_keys()
    blocks = F.array(keys["zip"], keys["cell"]).alias("blocks")
    combined = union_sides(candidates, incoming, "name", "address", "match_key", blocks)
    blocked = combined.select(
        "*",
        F.posexplode("blocks").alias(*_BLOCKING_KEYS),
        F.struct("name", "address").alias("parts"),
    )
    group_keys = ["side", *_BLOCKING_KEYS]
    value_cols = (["name"], ["address"], ["match_key", "parts"])
    grouping_sets = [group_keys + columns for columns in value_cols]
    grouped = blocked.filter(F.col("block").isNotNull()).groupingSets(
        grouping_sets, *chain(group_keys, *value_cols)
    )
    return grouped.agg(F.count("*").alias("rows"))


def _fit_mixture(
    patterns: np.ndarray, pair_counts: np.ndarray, iterations: int
) -> np.ndarray:
    """Estimate the match probability of each agreement pattern (at most eight) by expectation-maximisation."""

    def compute_posterior(
        match_prior: float, m_probs: np.ndarray, u_probs: np.ndarray
    ) -> np.ndarray:
        match = match_prior * np.where(patterns, m_probs, 1 - m_probs).prod(axis=1)
        non_match = (1 - match_prior) * np.where(patterns, u_probs, 1 - u_probs).prod(
            axis=1
        )
        return np.stack([match, non_match]) / (match + non_match)

    parameters = 0.1, np.full(len(FLAGS), 0.9), np.full(len(FLAGS), 0.1)
    for _ in range(iterations):
        matches, non_matches = compute_posterior(*parameters) * pair_counts
        estimates = (
            matches.sum() / pair_counts.sum(),
            matches @ patterns / matches.sum(),
            non_matches @ patterns / non_matches.sum(),
        )
        parameters = [
            np.clip(value, _MIN_PROBABILITY, 1 - _MIN_PROBABILITY)
            for value in estimates
        ]
    return compute_posterior(*parameters)[0]
