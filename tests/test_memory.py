"""Tests that Python worker memory usage stays bounded regardless of table size."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from placeknit.operators import graph

LINKAGE_QUERIES = [
    "review_next_pairs",
    "match_repaired_zip",
    "apply_review_verdicts",
    "stream_match_rates",
    "crosswalk_upsert",
    "source_overlap",
    "stream_match_locations",
]


def test_star_contraction_has_bounded_peak_memory():
    id_batches = (
        np.arange(start, start + 10_000) for start in range(0, 1_200_000, 10_000)
    )
    edge_batches = (
        pa.record_batch({"a": ids // 2, "b": -ids - 1}) for ids in id_batches
    )
    tracemalloc.start()
    try:
        assert sum(map(len, graph._contract_to_stars(0, edge_batches))) == 1_800_000
        assert tracemalloc.get_traced_memory()[1] < 64 * 2**20
    finally:
        tracemalloc.stop()
