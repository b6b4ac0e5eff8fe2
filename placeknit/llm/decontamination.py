"""Detect benchmark items in documents using size-partitioned MinHash containment search.

An item is far smaller than a document that contains it, so their Jaccard similarity is tiny and depends on both
sizes. As in LSH Ensemble (Zhu, Nargesian, Pu and Miller, VLDB 2016), both sides are therefore partitioned by size,
and the search is tuned for each pair of partitions. Signatures are bottom-k MinHash: a set's k lowest hashes.

Suppose a document with at most ``u`` shingles shares at least ``c`` with an item. The probability that the lowest
shared hash is not among the document's first ``k`` values is below ``exp(-k c / u)``, which determines ``k``. The
same bound determines the length of the item's signature. Candidates are verified against the actual shingles.

Items often share a prompt, which does not help identify the item a document contains. These shingles are excluded
from the item's signature and ``c`` is reduced by their count, so the prompt alone does not make a document a candidate.

This module uses only built-in Spark expressions.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeknit.llm.documents import (
    let,
    text_digest,
    sanitized_text,
    window_hashes,
    exclude_keys,
)
from placeknit.operators.joins import LookupTable, look_up
from placeknit.operators.lineage import optimizer_barrier, scratch_table, stores_result

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_EPSILON = 1e-9
# A shingle is treated as part of a prompt if it appears in more than this many items.
_PROMPT_ITEMS = 3


@stores_result
def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return each (document, benchmark item) pair whose shingle containment is at least ``threshold``.

    ``items`` has ``item_id`` and ``text``. The result has ``doc_id``, ``item_id``, the item's ``n_shingles``,
    ``n_shared`` and their ratio, ``containment``. The probability of missing a pair is below ``miss_rate``.

    Words are lowercased runs of letters and digits. An item shorter than a shingle must appear in full.
    Null texts and texts without words never match. Documents with a null id are dropped, but items with a null id
    are still searched. For duplicate ids, only the highest containment among their texts is returned.
    Texts are never truncated, other columns are ignored, and the result is empty if either input is empty.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("the threshold must lie in (0, 1] and the miss rate in (0, 1)")
    texts = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", sanitized_text())
    tokenized = (
        items.select("item_id", _words(sanitized_text()).alias("words"))
        .distinct()
        .filter(F.size("words") > 0)
    )
    # Key items by a hash of their words so that duplicates are searched only once.
    tokenized = scratch_table(tokenized.withColumn("item", F.xxhash64("words")))
    item_signatures = scratch_table(
        _build_item_signatures(
            tokenized.drop("item_id").distinct(), threshold, shingle_words
        )
    )
    # Either signature can miss the lowest shared hash, so each gets half of the allowed miss rate.
    safety_factor = math.log(2 / miss_rate)
    min_overlaps = dict(
        item_signatures.groupBy("width").agg(F.min("partition_needs")).collect()
    ) or {shingle_words: 1}

    def find_matches(width: int) -> DataFrame:
        width_items = item_signatures.filter(F.col("width") == width)
        return _verified(
            _candidates(texts, width_items, width, min_overlaps[width], safety_factor),
            width_items,
            width,
        )

    matches = look_up(
        reduce(DataFrame.union, map(find_matches, min_overlaps)),
        tokenized.drop("words"),
        ["item"],
    )
    metrics = F.struct(
        (F.col("n_shared") / F.col("n_shingles")).alias("containment"),
        "n_shingles",
        "n_shared",
    )
    best_matches = matches.groupBy("doc_id", "item_id").agg(
        F.max(metrics).alias("best")
    )
    return best_matches.select(
        "doc_id", "item_id", "best.n_shingles", "best.n_shared", "best.containment"
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Drop rows whose id is null or reported by :func:`find_contamination`, preserving all columns."""
    contaminated = find_contamination(docs, items, threshold, shingle_words)
    return exclude_keys(
        docs.filter(F.col("doc_id").isNotNull()),
        F.col("doc_id"),
        contaminated.select("doc_id"),
    )


def _words(text: str | Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def _shingles(words: Column, width: Column) -> Column:
    def build_shingles(tokens: Column) -> Column:
        starts = F.when(
            F.size(tokens) >= width, F.sequence(F.lit(1), F.size(tokens) - width + 1)
        ).otherwise(F.array())
        return F.transform(
            starts, lambda start: F.array_join(F.slice(tokens, start, width), " ")
        )

    return let(words, build_shingles)


def _signature(words: Column, width: int) -> Column:
    """Return the distinct shingle hashes in ascending order. The first k values are the bottom-k signature."""
    return F.sort_array(F.array_distinct(window_hashes(words, width)))


def _build_item_signatures(
    items: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return each ``item`` with its ``width``, ``shingles``, required shingle overlap (``needs``) and ``signature``.

    ``signature_needs`` is the required signature overlap, and ``partition_needs`` its size partition's lower bound.
    """
    with_width = items.withColumn(
        "width", F.least(F.size("words"), F.lit(shingle_words))
    )
    words, width = F.col("words"), F.col("width")
    signature = F.coalesce(
        *(F.when(width == n, _signature(words, n)) for n in range(1, shingle_words + 1))
    )
    shingle_cols = {
        "shingles": F.array_distinct(_shingles(words, width)),
        "signature": signature,
    }
    shingled = scratch_table(with_width.withColumns(shingle_cols).drop("words"))

    hashes = shingled.select("item", F.explode("signature").alias("value"))
    common_hashes = look_up(
        hashes,
        hashes.groupBy("value").count().filter(F.col("count") > _PROMPT_ITEMS),
        ["value"],
    )
    by_frequency_desc = F.sort_array(
        F.collect_list(F.struct("count", "value")), asc=False
    )["value"]
    with_prompt = shingled.join(
        common_hashes.groupBy("item").agg(by_frequency_desc.alias("prompt")),
        "item",
        "left",
    )
    min_overlap = F.ceil(F.size("shingles") * threshold - _EPSILON).cast("int")
    excluded_hashes = F.slice(F.coalesce("prompt", F.array()), 1, min_overlap - 1)
    return with_prompt.select(
        "item",
        "width",
        "shingles",
        min_overlap.alias("needs"),
        F.array_except("signature", excluded_hashes).alias("signature"),
        (min_overlap - F.size(excluded_hashes)).alias("signature_needs"),
        F.pow(2, F.floor(F.log2(min_overlap - F.size(excluded_hashes)))).alias(
            "partition_needs"
        ),
    )


def _candidates(
    texts: DataFrame,
    items: DataFrame,
    width: int,
    min_overlap: float,
    safety_factor: float,
) -> DataFrame:
    """Return (``doc_id``, ``item``) pairs with overlapping signatures, plus a ``text`` row per candidate document.

    If the index is small enough to broadcast, texts are carried through the join, and only candidate texts are
    shuffled, once. Otherwise only the signatures are shuffled, and the texts are joined back afterwards.
    """
    size = F.size("signature")
    item_overlap = F.col("signature_needs")
    # A signature with more hashes than a match is allowed to miss must contain a shared hash.
    item_length = F.least(
        size - item_overlap + 1, F.ceil(safety_factor * size / item_overlap)
    ).cast("int")
    item_hashes = F.explode(F.slice("signature", 1, item_length)).alias("value")
    index = LookupTable(items.select("item", "partition_needs", item_hashes), ["value"])

    def get_prefix_length(overlap: Column) -> Column:
        return F.least(
            F.ceil(safety_factor * F.col("partition_size") / overlap),
            F.col("partition_size"),
        ).cast("int")

    with_signature = texts.withColumn(
        "signature", optimizer_barrier(_signature(_words("text"), width))
    )
    with_size = with_signature.withColumn(
        "partition_size", F.pow(2, F.ceil(F.log2(F.size("signature"))))
    )
    doc_hashes = F.posexplode_outer(
        F.slice("signature", 1, get_prefix_length(F.lit(min_overlap)))
    ).alias("rank", "value")
    doc_cols = texts.columns if index.is_small else ["doc_id"]
    hits = index.attach(with_size.select(*doc_cols, "partition_size", doc_hashes))
    partition_overlap = F.col("partition_needs")
    hits = hits.filter(
        (F.col("partition_size") >= partition_overlap)
        & (F.col("rank") < get_prefix_length(partition_overlap))
    )
    if not index.is_small:
        pairs = scratch_table(hits.select("doc_id", "item").distinct())
        candidate_texts = look_up(
            texts, pairs.select("doc_id").distinct(), ["doc_id"]
        ).distinct()
        return scratch_table(
            pairs.unionByName(candidate_texts, allowMissingColumns=True)
        )
    exploded = hits.withColumn("is_pair", F.explode(F.lit([True, False])))
    is_pair = F.col("is_pair")
    output_cols = F.when(is_pair, F.col("item")).alias("item"), F.when(
        ~is_pair, F.col("text")
    ).alias("text")
    return scratch_table(exploded.select("doc_id", *output_cols).distinct())


def _verified(candidates: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """Return the pairs with enough overlap, including ``n_shingles`` and ``n_shared``. Each text is shingled once."""
    shingles = F.explode_outer(
        F.array_distinct(_shingles(_words("text"), F.lit(width)))
    ).alias("shingle")
    candidate_texts = candidates.dropna(subset="text").withColumn(
        "digest", text_digest(F.col("text"))
    )
    item_shingles = items.select(F.explode("shingles").alias("shingle")).distinct()
    doc_shingles = look_up(
        candidate_texts.select("doc_id", "digest", shingles), item_shingles, ["shingle"]
    )

    items_with_size = items.select(
        "item", "needs", "shingles", F.size("shingles").cast("long").alias("n_shingles")
    )
    pairs = look_up(
        candidates.select("doc_id", "item").dropna(), items_with_size, ["item"]
    )
    pair_shingles = pairs.withColumn("shingle", F.explode("shingles")).drop("shingles")
    shared = pair_shingles.join(doc_shingles, ["doc_id", "shingle"]).groupBy(
        "doc_id", "digest", "item", "needs", "n_shingles"
    )
    return shared.agg(F.count("*").alias("n_shared")).filter(
        F.col("n_shared") >= F.col("needs")
    )
