"""A logistic regression model that predicts whether an incoming row and a master row refer to the same business."""

import json
import logging
import math
from dataclasses import asdict, dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeknit.functions.geo import distance_m
from placeknit.functions.text import null_if_empty, token_sort_key, standard_address
from placeknit.learning.rules import is_held_out
from placeknit.operators.cascade import ADDRESS_IN_ZIP
from placeknit.operators.cleaning import MATCH_FIELDS
from placeknit.operators.evaluation import field_agrees, field_score, join_pair_rows
from placeknit.operators.lineage import checkpoint

logger = logging.getLogger(__name__)

_FUZZY_FIELDS = ("name", "sorted_name", "standard_address", "match_key")
_EXACT_FIELDS = ("zip", "house_number", "unit_number", "store_number")

# L2 regularization strength. Shrinks the weights towards zero to limit overfitting when there are few reviews.
_SHRINKAGE = 10.0
_PAIRS_PER_PARTITION = 500_000


def with_comparison_fields(locations: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select the match fields of cleaned locations and add the derived fields that the model compares."""
    name, address = F.col("name"), F.col("address")
    return locations.select(
        *passthrough_cols,
        *MATCH_FIELDS,
        "point",
        token_sort_key(name).alias("sorted_name"),
        standard_address(address).alias("standard_address"),
        null_if_empty(F.regexp_extract(address, "^[0-9]+", 0)).alias("house_number"),
        null_if_empty(F.regexp_extract(address, r" ([0-9]+)\z", 1)).alias(
            "unit_number"
        ),
        null_if_empty(F.regexp_extract(name, " ([0-9]+)(?![^ ])", 1)).alias(
            "store_number"
        ),
    )


def with_features(
    pairs: DataFrame, incoming: DataFrame, master: DataFrame
) -> DataFrame:
    """Add a ``features`` struct to pairs of :func:`with_comparison_fields` rows. Features are never null."""
    incoming_record = F.col("incoming")
    master_record = F.col("master")
    scored = join_pair_rows(pairs, incoming, master).withColumns(
        {
            **{field: field_score(field) / 100 for field in _FUZZY_FIELDS},
            "apart": distance_m(incoming_record["point"], master_record["point"]),
        }
    )
    features = {"match_key": F.col("match_key"), "no_distance": F.col("apart").isNull()}
    for field in ("name", "sorted_name", "standard_address"):
        lengths = F.length(null_if_empty(incoming_record[field])), F.length(
            null_if_empty(master_record[field])
        )
        score = F.when((lengths[0] + lengths[1]).isNotNull(), F.col(field))
        # Containment (the fraction of the shorter text found in the longer) tolerates truncation and added notes.
        containment = (
            score
            * (lengths[0] + lengths[1])
            / (2 * F.greatest(F.least(*lengths), F.lit(8)))
        )
        features |= {
            f"{field}_missing": score.isNull(),
            f"{field}_score": score,
            f"{field}_high_score": _top_quarter_hinge(score),
            f"{field}_contained": _top_quarter_hinge(containment),
        }
    for field in _EXACT_FIELDS:
        features |= {
            f"{field}_agrees": field_agrees(field),
            f"{field}_differs": incoming_record[field] != master_record[field],
        }
    features |= {
        f"within_{metres}_m": F.exp(-F.col("apart") / metres)
        for metres in (30, 300, 3000)
    }
    features["placeholder_name"] = (
        F.least(F.length(incoming_record["name"]), F.length(master_record["name"])) < 8
    )
    feature_cols = (
        F.coalesce(value.cast("double"), F.lit(0.0)).alias(name)
        for name, value in features.items()
    )
    return scored.select(*pairs.columns, F.struct(*feature_cols).alias("features"))


def _top_quarter_hinge(score: Column) -> Column:
    """Return 0 up to a score of 0.75, rising linearly to 1, so a linear model can give near matches extra weight."""
    return F.greatest(4 * score - 3, F.lit(0.0))


@dataclass(frozen=True)
class PairModel:
    """A logistic model with one weight per feature. Scoring is a native column expression, without UDFs or MLlib."""

    intercept: float
    weights: dict[str, float]
    is_learned: bool = True

    @classmethod
    def fit(cls, pairs: DataFrame) -> "PairModel":
        """Fit on the ``features`` of pairs that have a ``verdict`` and are not held out.

        If the training data lacks either class, fall back to a smoothed version of the address tier's threshold,
        with ``is_learned`` set to false.
        """
        train_df = pairs.filter(F.col("verdict").isNotNull() & ~is_held_out())
        num_pairs, num_positives = train_df.agg(
            F.count("*"), F.count_if("verdict")
        ).first()
        if num_positives in (0, num_pairs):
            logger.warning(
                "%d of %d training pairs are true, so a fixed rule stands in for the model",
                num_positives,
                num_pairs,
            )
            return cls(
                -ADDRESS_IN_ZIP.threshold / 4, {"match_key": 100 / 4}, is_learned=False
            )

        feature_names = pairs.schema["features"].dataType.names
        # Deterministic partitioning and sorting fix the order of floating-point sums, making training reproducible.
        partitioned = train_df.repartition(
            math.ceil(num_pairs / _PAIRS_PER_PARTITION), "row_id", "master_row"
        )
        examples = partitioned.sortWithinPartitions("row_id", "master_row").select(
            array_to_vector(F.array("features.*")).alias("features"),
            F.col("verdict").cast("double").alias("label"),
        )
        # With so few features, Newton steps need a fifth of the passes that LogisticRegression would make.
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=_SHRINKAGE / num_pairs, tol=1e-3
        )
        fitted = regression.fit(checkpoint(examples))
        weights = {
            name: round(float(weight), 6)
            for name, weight in zip(feature_names, fitted.coefficients.toArray())
        }
        return cls(round(fitted.intercept, 6), weights)

    def probability(self) -> Column:
        """Return a pair's match probability, computed from its ``features``."""
        terms = (
            F.col("features")[name] * weight for name, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.range(1, numPartitions=1).select(
            F.lit(json.dumps(asdict(self)))
        ).write.text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PairModel":
        return cls(**json.loads(spark.read.text(path).first()[0]))


def compute_holdout_metrics(scored: DataFrame) -> dict[str, float | None]:
    """Compute pair counts, precision, recall, F1 and ROC AUC on the held-out pairs that have a verdict."""
    holdout_df = scored.filter(is_held_out() & F.col("verdict").isNotNull())
    verdict = F.col("verdict")
    predicted = F.col("probability") >= 0.5
    true_positives = F.count_if(verdict & predicted)
    predicted_positives = F.count_if(predicted)
    actual_positives = F.count_if(verdict)
    metrics_df = holdout_df.agg(
        F.count("*").alias("pairs"),
        actual_positives.alias("true_pairs"),
        F.try_divide(true_positives, predicted_positives).alias("precision"),
        F.try_divide(true_positives, actual_positives).alias("recall"),
        F.try_divide(2 * true_positives, predicted_positives + actual_positives).alias(
            "f1"
        ),
    )
    metrics = {**metrics_df.first().asDict(), "roc_area": None}
    if 0 < metrics["true_pairs"] < metrics["pairs"]:
        labelled = holdout_df.select(
            "probability", verdict.cast("double").alias("label")
        )
        metrics["roc_area"] = BinaryClassificationEvaluator(
            rawPredictionCol="probability"
        ).evaluate(labelled)
    return metrics
