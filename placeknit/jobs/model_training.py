"""Train, evaluate and save the pair model."""

import json
import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeknit.learning.pair_model import PairModel, compute_holdout_metrics
from placeknit.learning.rules import is_held_out
from placeknit.operators.evaluation import PAIR_KEY
from placeknit.operators.lineage import checkpoint
from placeknit.sources.folders import Folder

logger = logging.getLogger(__name__)


def train_pair_model(pairs: DataFrame, output_path: str) -> DataFrame:
    """Train on labeled pairs with features, and return all pairs with their predictions.

    Under ``output_path``, ``model`` can be loaded with :meth:`PairModel.load`, and ``quality`` holds the
    evaluation metrics for the holdout set.
    """
    spark = pairs.sparkSession
    pairs = checkpoint(pairs)
    model = PairModel.fit(pairs)
    Folder(spark, f"{output_path}/model").replace(partial(model.save, spark))

    scored = pairs.select(
        *PAIR_KEY,
        "verdict",
        is_held_out().alias("held_out"),
        model.probability().alias("probability"),
    )
    metrics_json = json.dumps(
        {"is_learned": model.is_learned, **compute_holdout_metrics(scored)}
    )
    logger.info("Quality on held-out pairs: %s", metrics_json)
    Folder(spark, f"{output_path}/quality").replace(
        spark.range(1, numPartitions=1).select(F.lit(metrics_json)).write.text
    )
    return scored.withColumn("predicted", F.col("probability") >= 0.5)
