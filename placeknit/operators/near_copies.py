"""Detect near-duplicate master records that ZIP blocking misses."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeknit.functions.grams import gram_bitmap, minhash_bands
from placeknit.functions.text import trigrams
from placeknit.operators.cascade import BEST_MATCH_COLUMNS
from placeknit.operators.joins import salted_join
from placeknit.operators.lineage import optimizer_barrier, scratch_table

_BAND_SIZE = 5


def find_cross_zip_duplicates(
    candidates: DataFrame, min_jaccard: float = 0.7, recall: float = 0.995
) -> DataFrame:
    """Find pairs of master rows with different customers and ZIPs whose match keys have high trigram similarity.

    MinHash LSH generates candidate pairs of distinct keys, which are then verified exactly. ``recall`` is the
    probability of finding a pair at exactly ``min_jaccard``; it rises to 1 for identical trigram sets.

    Duplicates within one ZIP or customer are excluded. They are filtered per key and again per ``owner``
    (match key, ZIP and customer), so only pairs that belong in the result are expanded to rows.
    """
    complete = candidates.filter((F.col("name") != "") & (F.col("address") != ""))
    rows = scratch_table(complete.select(*BEST_MATCH_COLUMNS, "zip", "match_key"))
    keys = _keys(rows, min_jaccard, recall)
    self_pairs = keys.filter(_may_differ(F.col("sole"), F.col("sole"))).select(
        "match_key", "match_key", F.lit(1.0)
    )
    pairs = _find_similar_keys(keys, min_jaccard).union(self_pairs)

    owner_rows = rows.select(
        F.struct("match_key", "zip", "customer_id").alias("owner"), "master_row"
    )
    owners = owner_rows.select("owner").distinct().select("owner", "owner.match_key")
    is_canonical_pair = (F.col("match_key_a") != F.col("match_key_b")) | (
        F.col("owner_a") < F.col("owner_b")
    )
    pairs = _join_both_sides(pairs, owners, "match_key").filter(
        is_canonical_pair & _may_differ(F.col("owner_a"), F.col("owner_b"))
    )
    a, b = "master_row_a", "master_row_b"
    return _join_both_sides(pairs, owner_rows, "owner").select(
        F.least(a, b).alias(a), F.greatest(a, b).alias(b), "jaccard"
    )


def _keys(rows: DataFrame, min_jaccard: float, recall: float) -> DataFrame:
    """Return distinct match keys with their signatures. ``sole`` holds the key's ZIP and customer, each null unless unique."""

    def value_if_unique(name: str) -> Column:
        return F.when(
            (F.min(name) == F.max(name)) & (F.count(name) == F.count("*")), F.min(name)
        ).alias(name)

    num_bands = math.ceil(math.log(1 - recall, max(1 - min_jaccard**_BAND_SIZE, 1e-9)))
    keys = rows.groupBy("match_key").agg(
        F.min("master_row").alias("id"),
        F.struct(value_if_unique("zip"), value_if_unique("customer_id")).alias("sole"),
    )
    signatures = {
        "bands": minhash_bands(
            F.col("match_key"),
            width=3,
            padding=0,
            bands=num_bands,
            band_size=_BAND_SIZE,
        ),
        "bitmap": gram_bitmap(F.col("match_key"), width=3, words=2),
    }
    return scratch_table(keys.withColumns(signatures))


def _find_similar_keys(keys: DataFrame, min_jaccard: float) -> DataFrame:
    """Find pairs of distinct keys that share an LSH band, pass the in-join bitmap filter and reach ``min_jaccard``."""
    bitmap_words = F.col("bitmap")[0].alias("low"), F.col("bitmap")[1].alias("high")
    band_index = keys.select(
        "id",
        (F.length("match_key") - 2).alias("size"),
        *bitmap_words,
        F.explode("bands").alias("band"),
    )
    candidate_pairs = salted_join(
        *(
            _add_column_suffix(band_index, side).withColumnRenamed(
                f"band_{side}", "band"
            )
            for side in "ab"
        ),
        ["band"],
    )
    hamming_distance = sum(
        F.bit_count(F.col(f"{word}_a").bitwiseXOR(F.col(f"{word}_b")))
        for word in ("low", "high")
    )
    max_distance = (F.col("size_a") + F.col("size_b")) * (
        (1 - min_jaccard) / (1 + min_jaccard) + 1e-9
    )
    pairs = (
        candidate_pairs.filter(
            (F.col("id_a") < F.col("id_b")) & (hamming_distance <= max_distance)
        )
        .select("id_a", "id_b")
        .distinct()
    )

    key_pairs = _join_both_sides(pairs, keys.select("id", "match_key"), "id")
    grams = key_pairs.withColumns(
        {side: trigrams(F.col(f"match_key_{side}")) for side in "ab"}
    )
    jaccard = optimizer_barrier(
        F.size(F.array_intersect("a", "b")) / F.size(F.array_union("a", "b"))
    )
    return grams.select("match_key_a", "match_key_b", jaccard.alias("jaccard")).filter(
        F.col("jaccard") >= min_jaccard
    )


def _may_differ(a: Column, b: Column) -> Column:
    """Return true unless the two structs share a non-null ZIP or customer id."""
    return ~F.coalesce(
        (a["zip"] == b["zip"]) | (a["customer_id"] == b["customer_id"]), F.lit(False)
    )


def _add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))


def _join_both_sides(pairs: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Join ``df`` to both sides of each pair. Both joins are salted, as one pair can fan out to a large cross product."""
    for side in "ab":
        pairs = salted_join(
            scratch_table(pairs), _add_column_suffix(df, side), [f"{key}_{side}"]
        )
    return pairs
