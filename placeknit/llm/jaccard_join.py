"""Document self-join and near-duplicate removal based on the Jaccard similarity of word shingles.

Documents with identical shingle sets are collapsed into one canonical document. An LSH forest finds candidates among
the canonical documents, which are packed into blocks of bounded size. Two blocks that share a subtree form a tile,
which one task verifies exactly. This avoids shuffling a text once per candidate pair, assigns each pair to one tile,
and spreads a large cluster of near duplicates over many tasks without materializing its pairs as rows.

Boilerplate shared by many documents can also fill subtrees with dissimilar documents. Documents under oversized
roots are therefore kept only if enough of their shingles appear in other such documents.

Counting the links in a cluster of near duplicates takes time proportional to the number of links. Deduplication needs
only the classes, so it first connects each large cluster in linear time and then skips the tiles within it.
"""

import hashlib
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeknit.functions.arrays import label_connected_components
from placeknit.llm.batches import list_array, slice_by_text_bytes, rebatch_by_key
from placeknit.llm.documents import (
    frugal_settings,
    select_unique_id_texts,
    deduplicate_by_id,
    with_canonical_id,
    exclude_keys,
)
from placeknit.llm.lsh_forest import PREFIXES_TYPE, LshForest, shared_subtrees
from placeknit.llm.shingles import intersection_sizes, shingle_sets
from placeknit.operators.graph import connected_components
from placeknit.operators.joins import look_up, with_key_totals
from placeknit.operators.lineage import scratch_table, stores_result

SHINGLE_WORDS = 5
# Approximate block size limits, in shingles or documents, whichever is reached first.
SHINGLES_PER_BLOCK = 500_000
BLOCK_DOCUMENTS = 1_000


@stores_result
def similarity_classes(
    docs: DataFrame, forest: LshForest = LshForest(), shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Cluster similar documents and return ``doc_id``, ``class_id`` and ``n_links`` for each document.

    Two documents are linked if the Jaccard similarity of their lowercase word shingles (hashed to 64 bits) meets the
    forest's threshold. ``n_links`` counts the linked documents, including exact duplicates, and ``class_id`` is
    the lowest id in the connected component.

    A text shorter than a shingle is linked to texts with the same words; null and empty texts link to each other.
    Rows with a null id are dropped, and for duplicate ids the row whose text sorts last is used.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    search = _SimilaritySearch(docs, forest, shingle_words)
    links = search.link_summaries(search.seats(search.homes))
    classes = _resolve_class_ids(links).join(
        links.groupBy("first_copy").agg(F.sum("n_links").alias("n_links")), "first_copy"
    )
    return look_up(search.members, classes, ["first_copy"], "left").select(
        "doc_id",
        F.coalesce("class_id", "first_copy").alias("class_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1).alias("n_links"),
    )


@stores_result
def similar_pairs(
    docs: DataFrame, forest: LshForest = LshForest(), shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the pairs linked by :func:`similarity_classes`: ``doc_id``, a higher ``other_id`` and their ``jaccard``.

    Among identical shingle sets, only the canonical document lists all links. The others link to it with similarity 1.
    """
    search = _SimilaritySearch(docs, forest, shingle_words)
    emit_pairs = partial(_emit_link_pairs, forest.threshold, shingle_words)
    tiles = search.tiles(search.seats(search.homes))
    duplicates = search.members.filter(F.col("doc_id") != F.col("first_copy")).select(
        "first_copy", "doc_id", F.lit(1.0)
    )
    return tiles.mapInArrow(
        emit_pairs, "doc_id bigint, other_id bigint, jaccard double"
    ).union(duplicates)


def drop_near_duplicates(
    docs: DataFrame, forest: LshForest = LshForest(), shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the row with the lowest id in each of the :func:`similarity_classes`, preserving all columns."""
    with frugal_settings(docs.sparkSession):
        return exclude_keys(
            deduplicate_by_id(docs),
            F.col("doc_id"),
            _find_duplicate_ids(docs, forest, shingle_words),
        )


@stores_result
def _find_duplicate_ids(
    docs: DataFrame, forest: LshForest, shingle_words: int
) -> DataFrame:
    search = _SimilaritySearch(docs, forest, shingle_words)
    buckets, summaries = search.homes, []
    if not (large_buckets := buckets.filter(F.col("n_blocks") > 1)).isEmpty():
        summaries.append(search.link_summaries(_assign_to_first_block(large_buckets)))
        buckets = _rebucket_large_classes(buckets, _resolve_class_ids(summaries[0]))
    summaries.append(search.link_summaries(search.seats(buckets)))
    labeled = look_up(
        search.members,
        _resolve_class_ids(reduce(DataFrame.union, summaries)),
        ["first_copy"],
        "left",
    )
    return labeled.filter(
        F.col("doc_id") != F.coalesce("class_id", "first_copy")
    ).select("doc_id")


class _SimilaritySearch:
    """Candidate generation and verification for a corpus indexed by an LSH forest."""

    members: DataFrame
    """Every ``doc_id`` with its ``first_copy`` and ``n_copies``."""
    homes: DataFrame
    """Canonical documents that have candidates, bucketed by lowest neighbor id (``home``) and packed into blocks."""

    def __init__(self, docs: DataFrame, forest: LshForest, shingle_words: int):
        texts = select_unique_id_texts(docs)
        self._threshold = forest.threshold
        self._shingle_words = shingle_words
        sketches = _sketch_documents(texts, forest, shingle_words)
        canonical_docs = sketches.filter(F.col("doc_id") == F.col("first_copy"))
        self.members = sketches.select("doc_id", "first_copy", "n_copies")
        candidates = shared_subtrees(canonical_docs.select("doc_id", "prefixes"))
        # Materialize the candidate texts once so that later joins do not shuffle the rest of the corpus.
        self._texts = scratch_table(
            look_up(texts, candidates.select("doc_id").distinct(), ["doc_id"])
        )
        self._met = self._thinned(candidates)

        buckets = self._met.groupBy("doc_id").agg(
            F.min("first_doc").alias("home"), F.lit(False).alias("is_connected")
        )
        weight = F.greatest(
            F.col("n_shingles") / SHINGLES_PER_BLOCK, F.lit(1 / BLOCK_DOCUMENTS)
        )
        self.homes = _pack_into_blocks(
            buckets.join(
                canonical_docs.select("doc_id", "n_copies", weight.alias("fill")),
                "doc_id",
            )
        )

    def seats(self, buckets: DataFrame) -> DataFrame:
        """Assign each document to one tile per block it shares a subtree with, skipping already connected blocks."""
        block = F.xxhash64("home", "is_connected", "part").alias("block")
        blocks = buckets.select(
            "doc_id",
            "n_copies",
            block,
            F.when(F.col("is_connected"), F.col("home")).alias("family"),
        )
        subtree_docs = scratch_table(
            look_up(self._met.select("doc_id", "subtree"), blocks, ["doc_id"])
        )
        # Keep one row per cluster so that a document can skip all of its own cluster's blocks at once.
        neighbors = subtree_docs.groupBy(
            "subtree", F.col("family").alias("other_family")
        )
        neighbors = neighbors.agg(F.sort_array(F.collect_set("block")).alias("others"))
        is_same_cluster = F.coalesce(
            F.col("family") == F.col("other_family"), F.lit(False)
        )
        pairs = (
            look_up(subtree_docs, neighbors, ["subtree"])
            .filter(~is_same_cluster)
            .groupBy("doc_id", "n_copies", "block")
        )
        pairs = pairs.agg(
            F.explode(F.array_distinct(F.flatten(F.collect_set("others")))).alias(
                "other"
            )
        )
        tile_cols = F.least("block", "other").alias("left_block"), F.greatest(
            "block", "other"
        ).alias("right_block")
        is_right = (F.col("block") > F.col("other")).alias("is_right")
        return pairs.select("doc_id", "n_copies", *tile_cols, is_right)

    def tiles(self, assignments: DataFrame) -> DataFrame:
        """Join the tile assignments to their texts, then partition and sort by tile."""
        # Use an explicit count so Spark does not coalesce partitions by byte size, a poor proxy for compute cost.
        n_partitions = int(
            assignments.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        tiles = look_up(self._texts, assignments, ["doc_id"]).repartition(
            n_partitions, "left_block", "right_block"
        )
        return tiles.sortWithinPartitions(
            "left_block", "right_block", "is_right", "doc_id"
        )

    def link_summaries(self, assignments: DataFrame) -> DataFrame:
        summarize = partial(_summarize_links, self._threshold, self._shingle_words)
        return scratch_table(
            self.tiles(assignments).mapInArrow(
                summarize, "first_copy long, lowest long, n_links long"
            )
        )

    def _thinned(self, candidates: DataFrame) -> DataFrame:
        """Prune documents from oversized roots if they share too few shingles with other documents in those roots."""
        is_oversized = F.col("root_docs") > BLOCK_DOCUMENTS
        if candidates.filter(is_oversized).isEmpty():
            return candidates
        texts = look_up(
            self._texts,
            candidates.filter(is_oversized).select("doc_id").distinct(),
            ["doc_id"],
        )
        shingled = texts.mapInArrow(
            partial(_with_shingles, self._shingle_words),
            "doc_id bigint, shingles array<bigint>",
        )
        shingles = scratch_table(shingled).select(
            "doc_id", F.explode("shingles").alias("shingle")
        )
        doc_freqs = with_key_totals(shingles, "shingle", {"holders": F.count("*")})
        shared_ratios = doc_freqs.groupBy("doc_id").agg(
            (F.count_if(F.col("holders") > 1) / F.count("*")).alias("shared")
        )
        low_overlap_docs = shared_ratios.filter(F.col("shared") < self._threshold)
        return look_up(candidates, low_overlap_docs, ["doc_id"], "left").filter(
            ~is_oversized | F.col("shared").isNull()
        )


@stores_result
def _sketch_documents(
    texts: DataFrame, forest: LshForest, shingle_words: int
) -> DataFrame:
    """Return ``n_shingles``, ``prefixes``, ``first_copy`` and ``n_copies`` for each ``doc_id``."""
    schema = f"doc_id bigint, fingerprint binary, n_shingles bigint, prefixes {PREFIXES_TYPE}"
    return with_canonical_id(
        scratch_table(
            texts.mapInArrow(partial(_sketch_batches, forest, shingle_words), schema)
        )
    )


def _pack_into_blocks(buckets: DataFrame) -> DataFrame:
    """Add each bucket's block count (``n_blocks``) and each document's block index (``part``)."""
    buckets = scratch_table(buckets)
    join_keys = ["home", "is_connected"]
    large_buckets = (
        buckets.groupBy(*join_keys)
        .agg(F.ceil(F.sum("fill")).alias("n_blocks"))
        .filter(F.col("n_blocks") > 1)
    )
    packed = look_up(buckets, large_buckets, join_keys, "left").fillna(1, "n_blocks")
    return packed.withColumn("part", F.pmod(F.xxhash64("doc_id"), "n_blocks"))


def _assign_to_first_block(buckets: DataFrame) -> DataFrame:
    """Return tile assignments that pair a bucket's first block with each of its other blocks."""
    part = F.col("part")
    right_blocks = F.when(
        part == 0, F.sequence(F.lit(1), F.col("n_blocks") - 1)
    ).otherwise(F.array(part))
    tile_cols = F.col("home").alias("left_block"), F.explode(right_blocks).alias(
        "right_block"
    )
    return buckets.select(
        "doc_id", "n_copies", *tile_cols, (part > 0).alias("is_right")
    )


def _rebucket_large_classes(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """Move each known class larger than one block into its own bucket, flagged ``is_connected``."""
    labeled = scratch_table(
        buckets.join(
            classes.withColumnRenamed("first_copy", "doc_id"), "doc_id", "left"
        )
    )
    class_flags = (
        labeled.dropna(subset="class_id")
        .groupBy("class_id")
        .agg((F.sum("fill") > 1).alias("is_connected"))
    )
    flagged = look_up(
        labeled.drop("is_connected"), class_flags, ["class_id"], "left"
    ).fillna(False, "is_connected")
    bucket_id = F.when(F.col("is_connected"), F.col("class_id")).otherwise(
        F.col("home")
    )
    return _pack_into_blocks(
        flagged.select(
            "doc_id", "n_copies", "fill", "is_connected", bucket_id.alias("home")
        )
    )


def _resolve_class_ids(summaries: DataFrame) -> DataFrame:
    """Return the ``class_id`` of each ``first_copy`` that has at least one link."""
    components = scratch_table(
        connected_components(summaries.select("first_copy", "lowest"))
    )
    class_ids = components.groupBy("component").agg(F.min("node").alias("class_id"))
    return look_up(components, class_ids, ["component"]).select(
        F.col("node").alias("first_copy"), "class_id"
    )


def _sketch_batches(
    forest: LshForest, shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches):
        shingles, offsets = shingle_sets(batch["text"], shingle_words)
        doc_shingles = (
            shingles[start:stop] for start, stop in pairwise(offsets.tolist())
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": [
                    hashlib.sha256(shingle_set).digest()[:16]
                    for shingle_set in doc_shingles
                ],
                "n_shingles": np.diff(offsets),
                "prefixes": forest.prefixes(shingles, offsets),
            }
        )


def _with_shingles(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches):
        shingles, offsets = shingle_sets(batch["text"], shingle_words)
        yield batch.drop_columns("text").append_column(
            "shingles", list_array(offsets, shingles.view(np.int64))
        )


def _verify_tiles(
    threshold: float, shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each tile that has links, with the two row indices and the Jaccard similarity of every link."""
    for tile in rebatch_by_key(
        _with_shingles(shingle_words, batches), "left_block", "right_block"
    ):
        n_left = tile["is_right"].false_count
        # A tile with no right-side rows contains a single block, which is compared with itself.
        right_start = n_left % tile.num_rows
        left = tile["shingles"][:n_left]
        right = tile["shingles"][right_start:]
        n_shared = intersection_sizes(left, right)
        jaccard = n_shared / (
            np.add.outer(
                left.value_lengths().to_numpy(), right.value_lengths().to_numpy()
            )
            - n_shared
        )
        src, dst = np.nonzero(np.triu(jaccard >= threshold, 1 - right_start))
        if len(src):
            yield tile, src, dst + right_start, jaccard[src, dst]


def _summarize_links(
    threshold: float, shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each linked document in a tile, emit its link count and one edge that keeps its class connected."""
    for tile, src, dst, _ in _verify_tiles(threshold, shingle_words, batches):
        ids = tile["doc_id"].to_numpy()
        n_copies = tile["n_copies"].to_numpy()
        n_links = (
            np.bincount(src, n_copies[dst], len(ids))
            + np.bincount(dst, n_copies[src], len(ids))
        ).astype(np.int64)
        component_ids = ids[label_connected_components(src, dst, len(ids))]
        yield pa.record_batch(
            {"first_copy": ids, "lowest": component_ids, "n_links": n_links}
        ).filter(n_links > 0)


def _emit_link_pairs(
    threshold: float, shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile, src, dst, jaccard in _verify_tiles(threshold, shingle_words, batches):
        lower_ids, higher_ids = np.sort(
            tile["doc_id"].to_numpy()[np.stack([src, dst])], axis=0
        )
        yield pa.record_batch(
            {"doc_id": lower_ids, "other_id": higher_ids, "jaccard": jaccard}
        )
