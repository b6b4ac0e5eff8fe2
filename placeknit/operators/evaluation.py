"""Evaluate scores, matches and blocking rules against manually reviewed pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeknit.functions.similarity import indel_score
from placeknit.functions.text import first_word, null_if_empty
from placeknit.operators.cascade import link
from placeknit.operators.cleaning import MATCH_FIELDS
from placeknit.operators.joins import look_up
from placeknit.operators.lineage import checkpoint
from placeknit.operators.totals import union_sides, side_count_aggs, total, pad_groups

PAIR_KEY = ("row_id", "master_row")


def get_majority_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each pair's majority ``verdict`` after deduplicating reviews; null on a tie."""
    votes = reviews.select("review_id", *PAIR_KEY, "is_same").distinct()
    vote_margin = F.count_if("is_same") - F.count_if(~F.col("is_same"))
    return votes.groupBy(*PAIR_KEY).agg(
        F.when(vote_margin != 0, vote_margin > 0).alias("verdict")
    )


def join_pair_rows(
    pairs: DataFrame, incoming: DataFrame, master: DataFrame
) -> DataFrame:
    """Inner-join each pair to its two rows, added as the structs ``incoming`` and ``master``."""
    with_master = look_up(
        pairs,
        master.select("master_row", F.struct("*").alias("master")),
        ["master_row"],
    )
    return with_master.join(
        incoming.select("row_id", F.struct("*").alias("incoming")), "row_id"
    )


def field_score(field: str) -> Column:
    """Return the similarity score of a pair's two rows on ``field``."""
    return indel_score(F.col("incoming")[field], F.col("master")[field])


def field_agrees(field: str) -> Column:
    """Return whether a pair's two rows have the same non-null value for ``field``."""
    return F.coalesce(F.col("incoming")[field] == F.col("master")[field], F.lit(False))


def score_pairs(pairs: DataFrame, incoming: DataFrame, master: DataFrame) -> DataFrame:
    """Add text similarity scores and same-ZIP and same-cell flags to each pair."""
    fields = [*MATCH_FIELDS, "address"]
    return join_pair_rows(
        pairs, incoming.select("row_id", *fields), master.select("master_row", *fields)
    ).select(
        *pairs.columns,
        field_score("name").alias("name_score"),
        field_score("address").alias("address_score"),
        field_score("match_key").alias("key_score"),
        field_agrees("zip").alias("same_zip"),
        (field_agrees("zip") & field_agrees("lat") & field_agrees("lon")).alias(
            "same_cell"
        ),
    )


def compute_match_accuracy(
    incoming: DataFrame, candidates: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute the cascade's confusion matrix, precision and recall per source system. Only reviewed rows are linked."""
    verdicts = get_majority_verdicts(reviews).filter(F.col("verdict").isNotNull())
    reviewed_customers = candidates.select(
        "master_row", F.col("customer_id").alias("reviewed_customer")
    )
    pairs = checkpoint(
        verdicts.join(reviewed_customers, "master_row").drop("master_row")
    )
    rows = checkpoint(
        incoming.select("row_id", "source_system", *MATCH_FIELDS).join(
            pairs, "row_id", "left_semi"
        )
    )
    predicted = F.col("customer_id").eqNullSafe(F.col("reviewed_customer"))
    actual = F.col("verdict")
    true_positives = F.count_if(predicted & actual)
    return (
        link(rows, candidates)
        .join(pairs, "row_id")
        .groupBy("source_system")
        .agg(
            true_positives.alias("true_positives"),
            F.count_if(predicted & ~actual).alias("false_positives"),
            F.count_if(~predicted & actual).alias("false_negatives"),
            F.count_if(~predicted & ~actual).alias("true_negatives"),
            F.try_divide(true_positives, F.count_if(predicted)).alias(
                "match_precision"
            ),
            F.try_divide(true_positives, F.count_if(actual)).alias("match_recall"),
        )
    )


def blocking_keys() -> dict[str, Column]:
    """Return each rule's blocking key for a cleaned row. A key is null if an input is missing or empty."""
    zip_code = F.col("zip")
    coordinates = F.concat(
        F.col("lat").cast("string"), F.lit(" "), F.col("lon").cast("string")
    )
    return {
        "zip": zip_code,
        "zip3": F.left(zip_code, F.lit(3)),
        "cell": F.concat(zip_code, coordinates),
        "coordinates": coordinates,
        "name": null_if_empty(F.col("name")),
        "address": null_if_empty(F.col("address")),
        "zip_word": F.concat(zip_code, null_if_empty(first_word(F.col("name")))),
    }


def compute_blocking_costs(incoming: DataFrame, master: DataFrame) -> DataFrame:
    """Count each rule's candidate ``pairs`` from block sizes, without materializing the pairs."""
    keys = blocking_keys()
    keyed = union_sides(
        master, incoming, *(key.alias(rule) for rule, key in keys.items())
    )
    unpivoted = keyed.unpivot("side", list(keys), "rule_name", "key").dropna()
    block_sizes = unpivoted.groupBy("rule_name", "key").agg(*side_count_aggs())
    pair_count = total(F.col("master_rows") * F.col("incoming_rows")).alias("pairs")
    return (
        pad_groups(block_sizes, "rule_name", list(keys))
        .groupBy("rule_name")
        .agg(pair_count)
    )


def compute_blocking_coverage(
    incoming: DataFrame, master: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Count ``true_pairs`` grouped by the exact set of ``rules`` that retains them, at most one row per set."""
    keys = blocking_keys()
    key_cols = [key.alias(rule) for rule, key in keys.items()]
    confirmed = get_majority_verdicts(reviews).filter("verdict")
    pairs = join_pair_rows(
        confirmed,
        incoming.select("row_id", *key_cols),
        master.select("master_row", *key_cols),
    )
    matching_rules = F.array_compact(
        F.array(*(F.when(field_agrees(rule), rule) for rule in keys))
    )
    return pairs.groupBy(matching_rules.alias("rules")).agg(
        F.count("*").alias("true_pairs")
    )


def evaluate_blocking_rules(
    incoming: DataFrame, master: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return each blocking rule's candidate pair count and its recall on confirmed pairs."""
    rule_name = F.explode(F.lit(list(blocking_keys())))
    coverage = compute_blocking_coverage(incoming, master, reviews).withColumn(
        "rule_name", rule_name
    )
    retained_count = total(
        F.when(F.array_contains("rules", F.col("rule_name")), F.col("true_pairs"))
    )
    return (
        compute_blocking_costs(incoming, master)
        .join(coverage, "rule_name", "left")
        .groupBy("rule_name", "pairs")
        .agg(
            retained_count.alias("true_pairs_kept"),
            F.try_divide(retained_count, F.sum("true_pairs")).alias("pair_recall"),
        )
    )
