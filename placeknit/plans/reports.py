"""Reports on a linkage run: match rates, questionable matches and accuracy."""

from pyspark.sql import DataFrame, SparkSession

from placeknit.operators import auditing, evaluation, matching, reporting
from placeknit.plans import inputs


def match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and match rates per tier: overall, by source system, and by source system and state."""
    return reporting.compute_match_counts(
        inputs.linked(spark, data_dir, "source_system", "state_province_name")
    )


def approx_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source system's match rate from a random sample, without the cost of a full run."""
    _, incoming = inputs.raw_locations(spark, data_dir)
    return reporting.estimate_match_rates(incoming, inputs.candidates(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the best candidate scores per source system, including scores below the threshold."""
    incoming = inputs.incoming(spark, data_dir).select(
        "row_id", "source_system", "zip", "match_key"
    )
    return auditing.compute_score_quantiles(
        auditing.find_closest_in_zip(incoming, inputs.candidates(spark, data_dir)),
        "source_system",
    )


def customer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how often, when, by which sources and under which name each customer was reported, if at all."""
    linked = inputs.linked(spark, data_dir, "source_system", "observed_at")
    return reporting.compute_customer_coverage(
        linked, inputs.candidates(spark, data_dir)
    )


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the customer overlap between each pair of source systems."""
    return reporting.source_overlap(inputs.linked(spark, data_dir, "source_system"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cascade's results over a grid of its two thresholds."""
    return reporting.sweep_thresholds(*_load_match_inputs(spark, data_dir))


def precision_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cost and match counts across geo cell sizes, from whole degrees to five decimal places."""
    return reporting.sweep_precisions(*_load_match_inputs(spark, data_dir))


def threshold_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match raw names within each ZIP at a score threshold of 80, as a baseline without cleaning."""
    sides = inputs.raw_locations(spark, data_dir)
    return matching.best_match(
        *sides,
        "customer_desc",
        "customer_desc",
        80,
        block_on={"postal_code": "postal_code"},
    )


def unmatched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unmatched location with the reason and its closest candidate."""
    return auditing.explain_unmatched_rows(*_load_match_inputs(spark, data_dir))


def top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most similar customers in each location's ZIP."""
    return auditing.find_top_candidates(*_load_match_inputs(spark, data_dir))


def ambiguous_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches for which another customer would also have been accepted."""
    return auditing.find_ambiguous_matches(*_load_match_inputs(spark, data_dir))


def tier_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations that the geo and address tiers match to different customers."""
    return auditing.find_tier_conflicts(*_load_match_inputs(spark, data_dir))


def match_distance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches whose two locations are more than a kilometre apart."""
    return auditing.find_distant_matches(*_load_match_inputs(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of matches for manual review, stratified by tier and score band."""
    return auditing.sample_for_review(inputs.linked(spark, data_dir))


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewed pair with its text similarity scores and verdict."""
    pairs = evaluation.get_majority_verdicts(inputs.reviews(spark, data_dir))
    scored_pairs = evaluation.score_pairs(
        pairs, inputs.incoming(spark, data_dir), inputs.master(spark, data_dir)
    )
    return scored_pairs.select(*scored_pairs.drop("verdict").columns, "verdict")


def raw_name_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewed pair's raw names and their similarity, to measure the benefit of cleaning."""
    master, incoming = (
        side.select(side.columns[0], "customer_desc")
        for side in inputs.raw_locations(spark, data_dir)
    )
    pairs = evaluation.join_pair_rows(
        evaluation.get_majority_verdicts(inputs.reviews(spark, data_dir)),
        incoming,
        master,
    )
    names = (
        pairs[side]["customer_desc"].alias(f"{side}_name")
        for side in ("incoming", "master")
    )
    return pairs.select(
        *evaluation.PAIR_KEY,
        *names,
        evaluation.field_score("customer_desc").alias("score"),
        "verdict",
    )


def match_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cascade's precision and recall per source system against the review verdicts."""
    return evaluation.compute_match_accuracy(
        *_load_match_inputs(spark, data_dir), inputs.reviews(spark, data_dir)
    )


def blocking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare blocking rules by candidate pairs generated and true matches retained."""
    sides = inputs.incoming(spark, data_dir), inputs.master(spark, data_dir)
    return evaluation.evaluate_blocking_rules(*sides, inputs.reviews(spark, data_dir))


def _load_match_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.incoming(spark, data_dir), inputs.candidates(spark, data_dir)
