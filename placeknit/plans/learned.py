"""Queries that train on the reviewed pairs or on the location data itself."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeknit.jobs.model_training import train_pair_model
from placeknit.learning import agreement, learned_matching, rules, zones
from placeknit.learning.address_fields import (
    AddressModel,
    link_core_addresses,
    label_well_formed_addresses,
)
from placeknit.learning.pair_model import (
    PairModel,
    with_comparison_fields,
    with_features,
)
from placeknit.operators.cascade import MATCH_COLUMNS
from placeknit.operators.evaluation import get_majority_verdicts
from placeknit.operators.lineage import checkpoint, scratch_table
from placeknit.operators.totals import union_sides
from placeknit.plans import inputs
from placeknit.sources.folders import make_work_path
from placeknit.sources.tables import read_table


def learned_pair_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a classifier, save it under ``output`` and return each reviewed pair with its match probability."""
    incoming = with_comparison_fields(inputs.incoming(spark, data_dir), "row_id")
    master = with_comparison_fields(inputs.master(spark, data_dir), "master_row")
    pairs = with_features(
        get_majority_verdicts(inputs.reviews(spark, data_dir)), incoming, master
    )
    return train_pair_model(pairs, output or make_work_path(spark, "classifier"))


def learned_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all locations using a model trained on the reviews instead of fixed thresholds."""
    return learned_matching.link_by_model(*_load_inputs_and_model(spark, data_dir))


def review_next_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 500 most informative unreviewed pairs for active learning."""
    scored_pairs = learned_matching.score_candidate_pairs(
        *_load_inputs_and_model(spark, data_dir)
    )
    return learned_matching.select_pairs_for_review(
        scored_pairs, inputs.reviews(spark, data_dir)
    )


def learned_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each source system's match-key threshold on the reviews and evaluate it on held-out pairs."""
    return rules.learn_thresholds(*_load_review_inputs(spark, data_dir))


def learned_word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn interchangeable tokens, such as abbreviations, from confirmed pairs."""
    return rules.learn_word_variants(*_load_review_inputs(spark, data_dir))


def learned_blocking_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order the blocking rules to cover the confirmed matches with the fewest candidate pairs."""
    return rules.learn_blocking_order(*_load_review_inputs(spark, data_dir))


def agreement_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the match probability of each field agreement pattern without labels."""
    return agreement.agreement_weights(
        inputs.incoming(spark, data_dir), inputs.candidates(spark, data_dir)
    )


def learned_address_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all master, incoming and labelled addresses into house number, street, unit and notes."""
    labelled = read_table(spark, data_dir, "labelled_addresses").select(
        F.lit("labelled"), "label_id", "street_address"
    )
    return _train_address_model(spark, data_dir).split(
        _load_addresses(spark, data_dir).union(labelled), "street_address"
    )


def match_core_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cascade with a final tier on parsed address fields, for rows whose notes or unit lower their score."""
    incoming = inputs.incoming(spark, data_dir).withColumnRenamed(
        "street_address_line_1", "street_address"
    )
    candidates = inputs.candidates(spark, data_dir)
    model = _train_address_model(spark, data_dir)
    linked = link_core_addresses(incoming, candidates, "street_address", model)
    return linked.select("row_id", "core_key", *MATCH_COLUMNS)


def delivery_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each region's customer locations into eight compact zones."""
    return zones.assign_delivery_zones(inputs.master(spark, data_dir))


def _load_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    master, incoming = inputs.raw_locations(spark, data_dir)
    incoming = incoming.withColumnsRenamed(
        {"row_id": "row_no", "street_address_line_1": "street_address"}
    )
    return union_sides(
        master.withColumnRenamed("master_row", "row_no"),
        incoming,
        "row_no",
        "street_address",
    )


def _train_address_model(spark: SparkSession, data_dir: str) -> AddressModel:
    """Train the address model, holding out every fifth manual label for evaluation."""
    manual_labels = (
        read_table(spark, data_dir, "labelled_addresses")
        .filter(F.col("label_id") % 5 != 0)
        .drop("label_id")
    )
    return AddressModel.fit(
        manual_labels.unionByName(
            label_well_formed_addresses(
                _load_addresses(spark, data_dir), "street_address"
            )
        )
    )


def _load_review_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        inputs.incoming(spark, data_dir),
        inputs.master(spark, data_dir),
        inputs.reviews(spark, data_dir),
    )


def _load_inputs_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, PairModel]:
    incoming, master, reviews = _load_review_inputs(spark, data_dir)
    incoming = scratch_table(with_comparison_fields(incoming, "row_id"))
    master = scratch_table(with_comparison_fields(master, "master_row", "customer_id"))
    model = PairModel.fit(
        checkpoint(with_features(get_majority_verdicts(reviews), incoming, master))
    )
    return incoming, master.dropna(subset="customer_id"), model
