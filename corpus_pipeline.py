"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes a session, the documents that the stage before it kept, and the folder of the input tables.
All read texts of any length whole, and give no rows for an empty table. All but the last return whole rows unchanged,
with any further columns, whatever those are called.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from placeknit import build_session
from placeknit.llm.decontamination import drop_contaminated
from placeknit.llm.fragments import get_tokenizer_path
from placeknit.llm.jaccard_join import drop_near_duplicates
from placeknit.llm.mixing import mix_sources, with_shuffle_keys
from placeknit.llm.quality import keep_quality
from placeknit.llm.queries import ENCODING_MODEL, END_ID, read_corpus_table
from placeknit.llm.token_files import build_token_file_index, write_token_files
from placeknit.sources.folders import make_work_path
from placeknit.sources.progress import JobCheckpoint, fingerprint_files


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. Rows are checked regardless of id."""
    return keep_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the lowest id. Null ids are untraceable and are dropped.

    Null and empty texts form a single cluster. Among rows with the same id, the one whose text sorts last is used.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or have a null id. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, then shuffle. Repeated documents keep their id.

    Null and empty texts count as one byte, null is a regular source, and rows with the same id are repeated equally.
    """
    return mix_sources(docs).select("document.*")


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write every row to token files in the mixture's shuffle order, and return an index of their contents.

    The order depends only on the rows. A null or empty text is encoded as just the end token, and null ids are kept.
    """
    output = output or make_work_path(spark, "tokens")
    write_token_files(
        with_shuffle_keys(docs),
        output,
        get_tokenizer_path(ENCODING_MODEL),
        END_ID,
        order=["shuffle_key"],
    )
    return build_token_file_index(spark, output)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return an index of the documents in the token files.

    Each stage is checkpointed as Parquet in the shared folder, read back by the next stage and then released. A rerun
    on the same input files resumes after the last completed stage. Token files are written to ``output``, which
    defaults to the shared folder.
    """
    input_paths = (
        f"{sf_dir}/{name}.parquet" for name in ("documents", "labels", "benchmark")
    )
    checkpoint = JobCheckpoint(
        spark, "corpus", fingerprint_files(spark, *input_paths), output
    )

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_corpus_table(spark, sf_dir, "documents")
        name, stage = STAGES[n_stages - 1]
        docs = checkpoint.table(
            name, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )
        checkpoint.release(keep=name)
        return docs

    index_df = encode(spark, run_stages(len(STAGES) - 1), sf_dir, output)
    checkpoint.release()
    return index_df


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the token files"
    )
    options = parser.parse_args()
    index_df = run(build_session(), options.data, options.output)
    index_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
