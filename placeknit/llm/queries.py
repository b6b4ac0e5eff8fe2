"""Predefined corpus queries. Each takes a Spark session and a directory containing its input Parquet tables."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeknit.llm.decontamination import find_contamination
from placeknit.llm.fragments import get_tokenizer_path
from placeknit.llm.jaccard_join import similarity_classes
from placeknit.llm.mixing import mix_sources
from placeknit.llm.quality import evaluate_quality
from placeknit.llm.search import ranked_search
from placeknit.llm.sharding import build_shard_manifest
from placeknit.llm.token_counts import count_tokens
from placeknit.llm.token_files import build_token_file_index, write_token_files
from placeknit.llm.toxicity import fit_toxicity
from placeknit.llm.whitening import whiten
from placeknit.operators.lineage import optimizer_barrier
from placeknit.sources.folders import make_work_path
from placeknit.sources.tables import read_parquet

COUNTING_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
NUM_SHARDS = 16
ENCODING_MODEL = "byte_bpe_50k.json"
END_ID = 0
HITS_PER_ITEM = 20
NUM_COMPONENTS = 16
GRID_STEPS, GRID_OFFSET = 64, 1_000_000
HOLDOUT_MODULUS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, using Jaccard >= 0.8 on five-word shingles."""
    return similarity_classes(read_corpus_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents contaminated by a benchmark item, with the fraction of the item they contain."""
    return find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it is kept under the cutoffs certified for its language."""
    verdicts = evaluate_quality(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "labels"),
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    mixture = mix_sources(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", "source", "lang", "text"
        )
    )
    return mixture.select("document.*", "copy", "shuffle_key")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        get_tokenizer_path(COUNTING_MODEL),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 16 shards.

    ``law`` names the balancing criterion, which is byte size. ``grown_shard`` is always null, because changing the
    shard count requires a full reassignment.
    """
    manifest = build_shard_manifest(
        read_corpus_table(spark, data_dir, "documents"), NUM_SHARDS
    )
    criterion = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", criterion, "shard", "slot", grown_shard
    )


def token_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to token files in id order, and return an index built by decoding those files."""
    output = output or make_work_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        output,
        get_tokenizer_path(ENCODING_MODEL),
        END_ID,
    )
    return build_token_file_index(spark, output)


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 for each benchmark item, to show where its wording appears."""
    items = read_corpus_table(spark, data_dir, "benchmark").select(
        F.col("item_id").alias("query_id"), "text"
    )
    hits = ranked_search(
        read_corpus_table(spark, data_dir, "documents"), items, HITS_PER_ITEM
    )
    return hits.withColumnRenamed("query_id", "item_id")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's first 16 whitened components, one per row, fitted on the distinct vectors.

    Values are first quantized to integers, which makes near-duplicates equal. Vectors that overflow 64 bits when
    quantized are dropped. ``n`` is the number of distinct vectors. ``deviation`` is the squared distance from their
    mean times ``n`` squared, which is an integer; it is null on 64-bit overflow.
    """

    def quantize(value: Column) -> Column:
        scaled = value.cast("double") * GRID_STEPS
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled) + GRID_OFFSET)

    quantized = optimizer_barrier(F.transform("embedding", quantize)).alias("embedding")
    result = whiten(
        read_corpus_table(spark, data_dir, "embeddings").select("vec_id", quantized),
        NUM_COMPONENTS,
    )
    n = result.distinct.count()
    with_deviation = result.rows.select(
        "vec_id", _scaled_deviation(result.distinct, n).alias("deviation"), "whitened"
    )
    return with_deviation.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit(result.model.explained)[F.col("place")].alias("explained"),
        F.lit(result.identity_error).alias("identity_error"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. Labels for a fifth of the documents are held out for evaluation."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    held_out = F.coalesce(checksum % HOLDOUT_MODULUS == 0, F.lit(True))
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    ).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _scaled_deviation(distinct_vectors: DataFrame, n: int) -> Column:
    """Sum (n x - S)^2 over the elements x of ``embedding``, where S is that dimension's sum over distinct vectors."""
    elements = distinct_vectors.select(
        F.posexplode("embedding").alias("place", "entry")
    )
    sums = sorted(
        elements.groupBy("place")
        .agg(F.sum(F.col("entry").cast("decimal(28, 0)")))
        .collect()
    )
    # Decompose S as n q + r so that no intermediate value exceeds the result.
    quotients, remainders = (
        np.array([divmod(int(total), n) for _, total in sums], np.int64)
        .reshape(-1, 2)
        .T
    )

    def add_square(acc: Column, difference: Column) -> Column:
        return F.try_add(acc, F.try_multiply(difference, difference))

    scaled = F.zip_with(
        "embedding",
        F.lit(quotients),
        lambda x, q: F.try_multiply(F.try_subtract(x, q), F.lit(n)),
    )
    differences = F.zip_with(
        scaled, F.lit(remainders), lambda product, r: F.try_subtract(product, r)
    )
    return F.aggregate(differences, F.lit(0).cast("long"), add_square)
