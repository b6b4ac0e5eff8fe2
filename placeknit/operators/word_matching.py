"""Word-level matching across all ZIPs, by exact text or IDF-weighted cosine similarity."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeknit.functions.text import words
from placeknit.operators.cascade import BEST_MATCH_COLUMNS
from placeknit.operators.joins import LookupTable, look_up, salted_join
from placeknit.operators.lineage import checkpoint, optimizer_barrier, scratch_table
from placeknit.operators.ranking import first_per_key
from placeknit.operators.totals import total

# After two texts join on a key, the probe's next words at these offsets are checked against the target's bitmask.
_NEXT_WORD_OFFSETS = range(1, 4)
_MAX_PAIRED_WORDS = 48
# Cosine bounds are stored in single precision; this tolerance covers their rounding error.
_TOLERANCE = 1e-5


def match_exact_keys(incoming: DataFrame, candidates: DataFrame) -> DataFrame:
    """Match rows to candidates on exact cleaned name and address, preferring a candidate in the same ZIP.

    Candidates are first deduplicated to one row per join key to prevent join fan-out.
    """
    join_keys = ["name", "address"]
    valid_candidates = checkpoint(
        candidates.filter((F.col("name") != "") & (F.col("address") != "")).select(
            *join_keys, "zip", *BEST_MATCH_COLUMNS
        )
    )
    first_customer = F.min_by("customer_id", "master_row")
    any_zip_lookup = valid_candidates.groupBy(*join_keys).agg(
        first_customer.alias("anywhere"),
        F.count_distinct("customer_id").alias("n_customers"),
    )
    same_zip_lookup = valid_candidates.groupBy(*join_keys, "zip").agg(
        first_customer.alias("nearby")
    )
    matched = look_up(
        incoming.select("row_id", *join_keys, "zip"), any_zip_lookup, join_keys
    )
    return look_up(matched, same_zip_lookup, [*join_keys, "zip"], "left").select(
        "row_id",
        F.coalesce("nearby", "anywhere").alias("customer_id"),
        F.col("nearby").isNotNull().alias("same_zip"),
        "n_customers",
    )


def match_weighted_words(
    incoming: DataFrame, candidates: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Find each incoming row's best candidate by cosine similarity, weighting words by their IDF among candidates.

    Uses prefix filtering (after Bayardo, Ma and Srikant, 2007). With words sorted rarest first, the overlap of two
    texts is bounded by their first shared word plus either text's suffix from the second shared word onward. Texts are
    therefore joined on pairs of prefix words, which stay selective even when every individual word is common. The
    result is exact.
    """
    incoming_keys = scratch_table(incoming.select("row_id", "match_key"))
    probe_keys = scratch_table(
        incoming_keys.groupBy("match_key").agg(F.min("row_id").alias("probe"))
    )
    row_count = F.count("*").alias("copies")
    target_keys = scratch_table(
        first_per_key(
            candidates.select("match_key", *BEST_MATCH_COLUMNS),
            ["match_key"],
            ["master_row"],
            row_count,
        )
    )

    num_docs = target_keys.agg(total("copies")).first()[0]
    vocabulary = (
        target_keys.select(_explode_words(), "copies")
        .groupBy("word")
        .agg(F.sum("copies").alias("found_in"))
    )
    doc_freqs = LookupTable(vocabulary, ["word"])
    probes = _build_word_vectors(probe_keys, ["probe"], doc_freqs, num_docs)
    targets = _build_word_vectors(target_keys, BEST_MATCH_COLUMNS, doc_freqs, num_docs)

    probe_vectors = probes.select(
        "probe",
        F.col("entries.word").alias("words"),
        F.col("entries.mass").alias("masses"),
        "mass",
    )
    target_vectors = targets.select(
        *BEST_MATCH_COLUMNS,
        F.col("entries.word").alias("their_words"),
        F.col("mass").alias("their_mass"),
    )
    candidate_pairs = _find_candidate_pairs(
        probes, targets, max(threshold - _TOLERANCE, 0.0) ** 2
    )
    shared_sq_weights = F.filter(
        "masses", lambda _, i: F.array_contains("their_words", F.get("words", i))
    )
    cosine = F.least(
        _array_sum(shared_sq_weights) / F.sqrt(F.col("mass") * F.col("their_mass")),
        F.lit(1.0),
    )
    scored_pairs = candidate_pairs.join(target_vectors, "master_row").join(
        probe_vectors, "probe"
    )
    scored_pairs = scored_pairs.select(
        "probe", *BEST_MATCH_COLUMNS, optimizer_barrier(cosine).alias("similarity")
    )
    scaled_score = F.rint(F.col("similarity") * 1e9)
    best_matches = first_per_key(
        scored_pairs.filter(scaled_score >= round(threshold * 1e9)),
        ["probe"],
        [-scaled_score, "master_row"],
    )
    return look_up(
        incoming_keys, best_matches.join(probe_keys, "probe"), ["match_key"]
    ).select("row_id", *BEST_MATCH_COLUMNS, "similarity")


def _explode_words() -> Column:
    return F.explode(F.array_distinct(words(F.col("match_key")))).alias("word")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _bit_mask(bit: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit)


def _build_word_vectors(
    texts: DataFrame, ids: Sequence[str], counts: LookupTable, num_docs: int
) -> DataFrame:
    """Build an IDF-weighted vector for each text that has words, returning its ``ids`` and these columns:

    ``entries``
        Each ``word``, rarest first, with its squared weight (``mass``) and its hashed position in a 64-bit mask.
    ``mass``, ``rests``
        The squared norm of the vector, and the suffix sum of squared weights starting at each word.
    ``mask``
        The bitmask of all words in the text.
    """
    idf = 1 + F.log((1 + num_docs) / (1 + F.coalesce("found_in", F.lit(0))))
    entry = F.struct(
        "found_in",
        "word",
        (idf**2).alias("mass"),
        F.hash("word").bitwiseAND(63).alias("bit"),
    )
    # Per-word processing is expensive for the input size, so Spark would otherwise use too few tasks.
    repartitioned = texts.repartition(
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), *ids
    )
    words_with_freq = counts.attach(
        repartitioned.select(*ids, _explode_words()), "left"
    )
    vectors = words_with_freq.groupBy(*ids).agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    sq_weights = F.col("entries.mass")
    empty_mask = F.lit(0).cast("long")
    summary_cols = {
        "mass": _array_sum(sq_weights),
        "rests": F.transform(
            sq_weights,
            lambda _, i: _array_sum(F.slice(sq_weights, i + 1, F.size("entries"))),
        ),
        "mask": F.aggregate(
            "entries.bit", empty_mask, lambda mask, bit: mask.bitwiseOR(_bit_mask(bit))
        ),
    }
    return scratch_table(vectors.withColumns(summary_cols))


def _build_word_pair_keys(
    vectors: DataFrame, id_col: str, min_sq_cosine: float, min_long_sq_norm: float
) -> DataFrame:
    """Return one row per text and join ``key``, with an upper bound (``most``) on the weighted overlap for that key.

    A key encodes the first two shared words, or the only shared word. Long texts would produce too many word pairs,
    so they are keyed on the first shared word paired with itself. So is any text whose squared norm is large enough
    to match a long text, given ``min_long_sq_norm``.
    """
    first = F.col("first")
    second = F.col("second")
    num_words = F.size("entries")
    min_overlap = F.col("mass") * min_sq_cosine

    def get_entry(index: Column) -> Column:
        return F.get("entries", index)

    second_start = F.when(
        F.col("mass") >= min_sq_cosine * min_long_sq_norm, first
    ).otherwise(first + 1)
    second_end = F.when(num_words > _MAX_PAIRED_WORDS, first).otherwise(num_words)
    prefix_words = vectors.select(
        "*", F.posexplode("rests").alias("first", "rest")
    ).filter(F.col("rest") >= min_overlap)
    max_overlap = F.when(second > first, get_entry(first)["mass"]).otherwise(
        0.0
    ) + F.coalesce(F.get("rests", second), F.lit(0.0))
    next_word_cols = (
        get_entry(second + offset)[field].cast(dtype).alias(f"{field}{offset}")
        for offset in _NEXT_WORD_OFFSETS
        for field, dtype in (("bit", "int"), ("mass", "float"))
    )
    join_key = F.xxhash64(get_entry(first)["word"], get_entry(second)["word"]).alias(
        "key"
    )
    word_pairs = prefix_words.withColumn(
        "second", F.explode(F.sequence(second_start, second_end))
    ).filter(max_overlap >= min_overlap)
    bound_cols = max_overlap.cast("float").alias("most"), F.col("mass").cast(
        "float"
    ).alias("mass")
    return word_pairs.select(id_col, join_key, *bound_cols, "mask", *next_word_cols)


def _find_candidate_pairs(
    probes: DataFrame, targets: DataFrame, min_sq_cosine: float
) -> DataFrame:
    """Return the IDs of the pairs whose squared cosine similarity can reach ``min_sq_cosine``."""
    long_texts = (
        side.filter(F.size("rests") > _MAX_PAIRED_WORDS).select("mass")
        for side in (probes, targets)
    )
    min_long_sq_norm = (
        DataFrame.union(*long_texts).agg(F.min("mass")).first()[0] or sys.float_info.max
    )
    probe_keys = _build_word_pair_keys(
        probes, "probe", min_sq_cosine, min_long_sq_norm
    ).drop("mask")
    target_keys = _build_word_pair_keys(
        targets, "master_row", min_sq_cosine, min_long_sq_norm
    )
    target_keys = target_keys.selectExpr(
        "master_row", "key", "most AS their_most", "mass AS their_mass", "mask"
    )

    probe_bound = F.col("most")
    for offset in _NEXT_WORD_OFFSETS:
        is_absent = _bit_mask(F.col(f"bit{offset}")).bitwiseAND(F.col("mask")) == 0
        probe_bound -= F.when(is_absent, F.col(f"mass{offset}")).otherwise(0.0)
    max_overlap = F.least(probe_bound, F.col("their_most"))
    pairs = salted_join(probe_keys, target_keys, ["key"])
    pairs = pairs.filter(
        max_overlap * max_overlap >= min_sq_cosine * F.col("mass") * F.col("their_mass")
    )
    return pairs.select("probe", "master_row").distinct()
