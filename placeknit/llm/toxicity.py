"""Score toxicity with gradient-boosted trees over dense features, calibrated by isotonic regression.

The model is fitted on a bounded, deduplicated sample of labelled texts. The lexicon is learned from the whole
sample. The trees are trained on four of five folds, and the held-out fold calibrates their output to a probability.
Scoring a corpus takes a single pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeknit.functions.arrays import expand_ranges
from placeknit.llm.batches import slice_by_text_bytes
from placeknit.llm.documents import select_unique_id_texts, sanitized_text
from placeknit.llm.lexicon import NUM_FOLDS, UNSEEN_FOLD, Lexicon, learn_lexicon
from placeknit.llm.shingles import shingle_sets
from placeknit.llm.toxic_features import FEATURES, with_features
from placeknit.operators.joins import look_up
from placeknit.operators.lineage import removing_scratch_tables, scratch_table
from placeknit.sources.folders import Folder

_CALIBRATION_FOLD = 0
# Deduplication uses a bottom-k sketch of shingle hashes. A text is a duplicate unless, among texts with its label,
# it has the lowest id for at least half of the shingles in its sketch.
_SKETCH_SIZE, _SKETCH_WORDS = 16, 3
_ROWS_PER_TASK = 20_000
_LEXICON_SCHEMA = pa.schema({"term": pa.string(), "strengths": pa.list_(pa.float64())})


@dataclass(frozen=True)
class ToxicitySettings:
    """Training parameters for the toxicity model."""

    max_examples: int = 50_000
    """Maximum number of labelled documents to train on, sampled by lowest id hash."""
    max_terms: int = 20_000
    """Maximum number of words and stems in the learned lexicon."""
    known_terms: tuple[str, ...] = ()
    """Lowercase words treated as toxic regardless of the labels."""
    trees: int = 20
    depth: int = 4
    step: float = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon for feature extraction and a fitted pipeline that maps the features to a score."""

    lexicon: Lexicon
    classifier: PipelineModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, with a ``score`` from 0 to 1 and its features, computed from ``text`` alone.

        Texts are never truncated, null is scored as empty, and identical texts get identical scores. Null and
        duplicate ids pass through. Other columns are ignored, and empty input returns no rows.
        """
        texts = docs.select(
            "doc_id", F.lit(UNSEEN_FOLD).alias("fold"), sanitized_text()
        )
        return self.classifier.transform(with_features(texts, self.lexicon)).select(
            "doc_id", "score", *FEATURES
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Atomically save the model to a new directory. The ``lexicon`` table is also meant for manual inspection."""

        def write(staging_dir: str) -> None:
            spark.createDataFrame(self.lexicon.entries).coalesce(1).write.parquet(
                f"{staging_dir}/lexicon"
            )
            self.classifier.save(f"{staging_dir}/classifier")

        if (folder := Folder(spark, path)).exists():
            raise FileExistsError(f"{folder.path} exists")
        folder.publish(write)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        return cls(
            Lexicon(spark.read.parquet(f"{path}/lexicon").toArrow()),
            PipelineModel.load(f"{path}/classifier"),
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model from ``labels``, which holds ``doc_id`` and ``toxic`` (1 or 0) for a random sample of documents.

    Null labels and ids are ignored, and conflicting labels resolve to toxic. For duplicate ids, the row whose text
    sorts last is used. Exact and near duplicates are removed so that a duplicate cluster cannot fill the lexicon
    with its benign words. If the training folds do not contain both classes, the model returns a constant score:
    the fraction of toxic examples, or 0 if there are no examples.
    """
    with removing_scratch_tables():
        examples = _build_training_examples(docs, labels, settings.max_examples)
        is_train = F.col("fold") != _CALIBRATION_FOLD
        label = F.col("is_toxic").cast("double")
        n_examples, toxic_rate, train_toxic_rate = examples.agg(
            F.count("*"), F.avg(label), F.avg(F.when(is_train, label))
        ).first()
        if not 0 < (train_toxic_rate or 0) < 1:
            constant_scorer = SQLTransformer(
                statement=f"SELECT *, double({toxic_rate or 0}) AS score FROM __THIS__"
            )
            return ToxicityModel(
                Lexicon(_LEXICON_SCHEMA.empty_table()), PipelineModel([constant_scorer])
            )

        lexicon = learn_lexicon(examples, settings.max_terms, settings.known_terms)
        featurized = scratch_table(
            with_features(examples.withColumn("label", label), lexicon)
        )
        # Tree training samples rows by position, so row order must not depend on the input partitioning.
        featurized = featurized.repartition(
            1 + n_examples // _ROWS_PER_TASK, "doc_id"
        ).sortWithinPartitions("doc_id")
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        vectors = assembler.transform(featurized).select("fold", "label", "features")
        gbt = GBTClassifier(
            maxIter=settings.trees,
            maxDepth=settings.depth,
            stepSize=settings.step,
            seed=0,
        )
        gbt_model = (
            gbt.setMaxBins(128).setCheckpointInterval(-1).fit(vectors.filter(is_train))
        )

        # Add one anchor point per class so that calibrated scores span 0 to 1, however few rows the fold has.
        anchors = [(label, Vectors.dense(1 - label, label)) for label in (0.0, 1.0)]
        predictions = gbt_model.transform(vectors.filter(~is_train)).select(
            "label", "probability"
        )
        predictions = predictions.union(
            docs.sparkSession.createDataFrame(anchors, predictions.schema)
        )
        calibrator = IsotonicRegression(
            featuresCol="probability", featureIndex=1, predictionCol="score"
        ).fit(predictions)
        return ToxicityModel(lexicon, PipelineModel([assembler, gbt_model, calibrator]))


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return ``doc_id``, ``fold``, ``is_toxic`` and ``text`` for a deduplicated sample of the labelled documents."""
    doc_labels = (
        labels.select(F.col("doc_id").cast("long"), "toxic").dropna().groupBy("doc_id")
    )
    doc_labels = doc_labels.agg(
        F.bool_or(F.col("toxic").cast("int") == 1).alias("is_toxic")
    )
    id_hash = F.xxhash64("doc_id")
    sample = scratch_table(
        look_up(
            select_unique_id_texts(docs),
            doc_labels.orderBy(id_hash, "doc_id").limit(limit),
            ["doc_id"],
        )
    )

    sketches = sample.mapInArrow(
        _compute_sketches,
        "doc_id bigint, is_toxic boolean, size bigint, shingle bigint",
    )
    first_docs = sketches.groupBy("is_toxic", "shingle").agg(
        F.min(F.struct("doc_id", "size")).alias("first")
    )
    deduped = (
        first_docs.groupBy("first.doc_id", "first.size")
        .count()
        .filter(2 * F.col("count") >= F.col("size"))
    )
    return look_up(sample, deduped.select("doc_id"), ["doc_id"]).withColumn(
        "fold", F.pmod(id_hash, F.lit(NUM_FOLDS))
    )


def _compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches):
        shingles, offsets = shingle_sets(batch["text"], _SKETCH_WORDS)
        sizes = np.minimum(np.diff(offsets), _SKETCH_SIZE)
        row_idx, shingle_idx = expand_ranges(offsets[:-1], offsets[:-1] + sizes)
        passthrough = {
            name: batch[name].take(row_idx) for name in ("doc_id", "is_toxic")
        }
        yield pa.record_batch(
            {
                **passthrough,
                "size": sizes[row_idx],
                "shingle": shingles[shingle_idx].view(np.int64),
            }
        )
