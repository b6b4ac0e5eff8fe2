"""Ranked lexical search: retrieve the top-k documents for each query using integer BM25 scores.

The index is partitioned by document, so texts and postings are never shuffled and frequent terms cause no hot
keys. One pass materializes the postings of the query terms, which Spark aggregates into corpus-wide statistics.
Each task then sorts its postings into impact lists, one bounded shard at a time, and runs the Best Position Algorithm
on them. It keeps a running top-k per query across shards, and only those results are merged across tasks.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeknit.llm.batches import list_array, rebatch_by_size, slice_by_text_bytes
from placeknit.llm.best_position import ImpactLists, Leaders
from placeknit.llm.documents import select_unique_id_texts
from placeknit.llm.words import split_terms
from placeknit.operators.lineage import scratch_table, stores_result
from placeknit.operators.ranking import top_per_key

# Approximate size of each block of queries sent to the tasks, counting 16 bytes per result.
QUERY_BLOCK_BYTES = 8 * 2**20
SHARD_POSTINGS = 2**19

_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte) in string.ascii_letters + string.digits else 0
    for byte in range(256)
).lower()
_POSTINGS_SCHEMA = "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>"
_HITS_SCHEMA = "query_id bigint, doc_id bigint, score bigint"


@dataclass(frozen=True)
class Bm25:
    """BM25 with k1 in tenths and b in percent. Only the IDF weights need floating point, so scores compare exactly."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100 percent"
            )

    def weight(self, holders: int, n_docs: int) -> int:
        """Return the inverse document frequency, in thousandths, of a term found in ``holders`` documents."""
        return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))

    def impacts(
        self,
        counts: np.ndarray,
        lengths: np.ndarray,
        docs: np.ndarray,
        corpus: "_Corpus",
    ) -> np.ndarray:
        """Return each posting's saturated term frequency, in millionths. ``docs`` holds indices into ``lengths``."""
        # These products can overflow 64 bits.
        relative_lengths = (
            lengths.astype(object) * self.b_percent * corpus.n_docs // corpus.n_terms
        ).astype(np.int64)
        return (
            10**9
            * counts
            // (
                1000 * counts
                + self.k1_tenths * (100 - self.b_percent + relative_lengths)[docs]
            )
        )


@dataclass(frozen=True)
class _Corpus:
    n_docs: int
    n_terms: int
    weights: np.ndarray
    """IDF weights, indexed by term id in the query vocabulary."""


@stores_result
def ranked_search(
    docs: DataFrame, queries: DataFrame, k: int = 20, scoring: Bm25 = Bm25()
) -> DataFrame:
    """Return the top ``k`` documents for each query: ``query_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    ``queries`` has an integer ``query_id`` and a ``text``. Terms are runs of ASCII letters, digits and non-ASCII
    characters; only A to Z are lowercased. A repeated query term counts once per occurrence. Only documents with
    a positive score are returned, and ties are broken by ascending id. The result is exact.

    Texts are never truncated. A text without terms, such as a null or empty one, never matches and does not count
    as a document. In both inputs, rows with a null id are dropped, and ids are deduplicated by keeping the text
    that sorts last. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("at least one document must be asked for")
    texts = select_unique_id_texts(docs)
    queries = scratch_table(
        select_unique_id_texts(
            queries.select(F.col("query_id").alias("doc_id"), "text")
        )
    )
    total_bytes = queries.agg(F.sum(F.octet_length("text") + 16.0 * k)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / QUERY_BLOCK_BYTES)
    block_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks))
    results = (
        _search_block(texts, queries.filter(block_id == i).toArrow(), k, scoring)
        for i in range(n_blocks)
    )
    return reduce(DataFrame.union, results)


@stores_result
def _search_block(
    texts: DataFrame, queries: pa.Table, k: int, scoring: Bm25
) -> DataFrame:
    query_texts = queries["text"].combine_chunks()
    vocabulary = pc.unique(split_terms(query_texts, _NORMALIZATION_TABLE)[0])
    postings = scratch_table(
        texts.mapInArrow(partial(_postings, vocabulary), _POSTINGS_SCHEMA).filter(
            F.col("n_terms") > 0
        )
    )

    n_docs, n_terms = postings.agg(F.count("*"), F.sum("n_terms")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, doc_freq in (
        postings.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    ):
        weights[term] = scoring.weight(doc_freq, n_docs)

    query_batch = pa.record_batch(
        {
            "query_id": queries["doc_id"].combine_chunks(),
            **_count_terms(query_texts, vocabulary),
        }
    )
    hits = postings.mapInArrow(
        partial(
            _top_k_per_partition,
            query_batch,
            k,
            scoring,
            _Corpus(n_docs, n_terms, weights),
        ),
        _HITS_SCHEMA,
    )
    return top_per_key(hits, ["query_id"], [F.desc("score"), "doc_id"], k).select(
        "query_id", "rank", "doc_id", "score"
    )


def _count_terms(
    texts: pa.Array, vocabulary: pa.Array
) -> dict[str, pa.Array | np.ndarray]:
    """Return each text's total term count, and its sorted in-vocabulary term ids with their frequencies."""
    terms, bounds = split_terms(texts, _NORMALIZATION_TABLE)
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    text_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
    postings, counts = np.unique(
        (text_indices << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    offsets = np.searchsorted(postings >> 32, np.arange(len(texts) + 1))
    columns = {"terms": postings, "counts": counts}
    return {"n_terms": np.diff(bounds)} | {
        name: list_array(offsets, values.astype(np.int32))
        for name, values in columns.items()
    }


def _postings(
    vocabulary: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], **_count_terms(batch["text"], vocabulary)}
        )


def _top_k_per_partition(
    queries: pa.RecordBatch,
    k: int,
    scoring: Bm25,
    corpus: _Corpus,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def flatten_postings(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (
            batch[name].flatten().to_numpy().astype(np.int64)
            for name in ("terms", "counts")
        )

    query_terms, query_term_counts = flatten_postings(queries)
    weights = corpus.weights[query_terms] * query_term_counts
    spans = [
        slice(*bounds) for bounds in pairwise(queries["terms"].offsets.to_pylist())
    ]
    top_k = [Leaders(k)] * len(spans)
    for shard in rebatch_by_size(
        batches,
        lambda batch: batch["terms"].value_lengths().to_numpy() + 1,
        SHARD_POSTINGS,
    ):
        (terms, counts), doc_indices = (
            flatten_postings(shard),
            pc.list_parent_indices(shard["terms"]).to_numpy(),
        )
        impacts = scoring.impacts(
            counts, shard["n_terms"].to_numpy(), doc_indices, corpus
        )
        impact_lists = ImpactLists(
            shard["doc_id"].to_numpy(), doc_indices, terms, impacts, len(corpus.weights)
        )
        top_k = [
            impact_lists.improved(current, query_terms[span], weights[span])
            for current, span in zip(top_k, spans)
        ]
    if top_k:
        _, doc_ids, scores = zip(*top_k)
        query_ids = np.repeat(queries["query_id"].to_numpy(), list(map(len, scores)))
        hits = {
            "query_id": query_ids,
            "doc_id": np.concatenate(doc_ids),
            "score": np.concatenate(scores),
        }
        yield pa.record_batch(hits)
