"""A MinHash LSH forest (Bawa, Condie and Ganesan, WWW 2005) with tries represented as sorted rows.

In each tree, a set's MinHash values form a path. The leading labels are hashed to a ``root`` and the rest are
bit-packed into an integer, so paths with the same root and prefix form a contiguous range from ``low`` to ``high``.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeknit.llm.batches import list_array
from placeknit.llm.words import splitmix64
from placeknit.operators.joins import look_up
from placeknit.operators.lineage import scratch_table, stores_result

PREFIXES_TYPE = "array<struct<root: bigint, low: int, high: int>>"
# Total bits for the labels below a root. This bounds the trie size regardless of how many sets it contains.
_PATH_BITS = 15
_EPSILON = 1e-9


@dataclass(frozen=True)
class LshForest:
    """A forest of ``trees`` tries with ``depth`` levels each.

    A pair with Jaccard similarity ``threshold`` collides with probability ``target_recall``.
    """

    threshold: float = 0.8
    target_recall: float = 0.999999
    trees: int = 32
    depth: int = 6

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.target_recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the target recall in (0, 1)"
            )
        if not self._depths_on_target():
            raise ValueError(
                f"{self.trees} trees cannot reach that recall at a similarity of {self.threshold}"
            )

    @property
    def root_depth(self) -> int:
        """The minimum prefix length, one label shorter than the average set requires."""
        return max(1, max(self._depths_on_target()) - 1)

    def prefixes(self, members: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return the search prefix in each tree for every non-empty set ``members[offsets[k]:offsets[k + 1]]``."""
        signatures = self.signatures(members, offsets)
        roots = np.arange(self.trees, dtype=np.uint64) << 32
        for level in range(self.root_depth):
            roots = splitmix64(roots + signatures[..., level])
        bits, paths = _PATH_BITS // max(1, self.depth - self.root_depth), np.zeros(
            roots.shape, np.int32
        )
        for level in range(self.root_depth, self.depth):
            paths = paths << bits | (
                splitmix64(signatures[..., level].astype(np.uint64)) % 2**bits
            ).astype(np.int32)
        suffix_lengths = self.depth - self.prefix_lengths(signatures, np.diff(offsets))
        suffix_masks = ((1 << bits * suffix_lengths) - 1).astype(np.int32)
        fields = [
            field.ravel()
            for field in (
                roots.view(np.int64),
                paths & ~suffix_masks,
                paths | suffix_masks,
            )
        ]
        prefixes = pa.StructArray.from_arrays(fields, ["root", "low", "high"])
        return list_array(np.arange(len(offsets)) * self.trees, prefixes)

    def signatures(self, members: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the MinHash values, indexed by set, tree and level."""
        multipliers = (
            splitmix64(
                np.arange(1, self.trees * self.depth + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )
        values = members.astype(np.uint32) | 1
        min_hashes = [
            np.minimum.reduceat(values * multiplier, offsets[:-1])
            for multiplier in multipliers
        ]
        return np.stack(min_hashes, axis=1).reshape(-1, self.trees, self.depth)

    def prefix_lengths(self, signatures: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return each set's prefix lengths, dropping one label per tree in turn until the target recall is reached.

        A neighbouring set has the same label if it contains the member with the minimum hash and none of its
        other members hashes lower. A set's own MinHash values therefore determine each prefix's collision
        probability: low values allow longer prefixes. The worst case is taken over three neighbours that just
        meet the threshold: a subset, a superset, and one halfway between.
        """
        n_shared = np.ceil(
            np.linspace(self.threshold, 1, 3)[:, None] * sizes - _EPSILON
        )
        n_extra = np.floor(n_shared / self.threshold + _EPSILON) - sizes
        log_containment = np.log(n_shared / sizes)[..., None, None]
        n_extra = n_extra[..., None, None]
        match_prob = np.exp(
            np.cumsum(
                log_containment + n_extra * np.log1p(signatures / -(2.0**32)), axis=-1
            )
        )
        # Log miss probabilities, indexed by neighbour, set, prefix length (longest first) and tree.
        log_miss = np.log1p(-np.minimum(match_prob, 1 - _EPSILON))[
            ..., self.root_depth - 1 :
        ][..., ::-1].swapaxes(2, 3)
        deltas = np.diff(log_miss, axis=2).reshape(*n_shared.shape, -1)
        log_miss_before_step = (
            log_miss[:, :, 0].sum(axis=-1, keepdims=True)
            + np.cumsum(deltas, axis=-1)
            - deltas
        )
        steps = (
            log_miss_before_step.max(axis=0) > math.log1p(-self.target_recall)
        ).sum(axis=-1, keepdims=True)
        return self.depth - (steps + np.arange(self.trees)[::-1]) // self.trees

    def _depths_on_target(self) -> list[int]:
        depths = range(1, self.depth + 1)
        return [
            depth
            for depth in depths
            if (1 - self.threshold**depth) ** self.trees <= 1 - self.target_recall
        ]


@stores_result
def shared_subtrees(sets: DataFrame) -> DataFrame:
    """Find candidate groups, rather than pairs, among rows of ``doc_id`` and ``prefixes``.

    Returns ``doc_id``, ``subtree``, the subtree's ``first_doc`` and the root's document count ``root_docs`` for every
    document that falls under a search prefix with another document. Prefixes are aggregated before sorting, so
    the documents of a skewed root are never shuffled to a single task.
    """
    entries = sets.select("doc_id", F.inline("prefixes"))
    shared_roots = (
        entries.groupBy("root").count().filter(F.col("count") > 1).select("root")
    )
    entries = scratch_table(look_up(entries, shared_roots, ["root"], "left_semi"))

    prefix_keys = ["root", "low", "high"]
    prefix_counts = entries.groupBy(*prefix_keys).agg(
        F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc")
    )
    # Ranges are nested or disjoint, so in trie order the running max of "high" identifies the widest enclosing prefix.
    with_subtree_end = prefix_counts.withColumn(
        "top", F.max("high").over(Window.partitionBy("root").orderBy("low"))
    )
    subtree_window = Window.partitionBy("root", "top")
    subtrees = with_subtree_end.select(
        *prefix_keys,
        F.xxhash64("root", "top").alias("subtree"),
        F.min("first_doc").over(subtree_window).alias("first_doc"),
        F.sum("n_docs").over(Window.partitionBy("root")).alias("root_docs"),
        F.sum("n_docs").over(subtree_window).alias("n_docs"),
    )
    return look_up(
        entries, subtrees.filter(F.col("n_docs") > 1).drop("n_docs"), prefix_keys
    ).drop(*prefix_keys)
