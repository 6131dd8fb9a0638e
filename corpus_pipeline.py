"""Pipeline that converts raw documents into token ID shards for training.

Each stage reads the full output of the previous stage and is saved as Parquet. All stages except
the last return rows with the ``documents`` schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from shelfspark.llm.decontamination import decontaminate
from shelfspark.llm.minhash import SimilarityConfig
from shelfspark.llm.mixing import mix
from shelfspark.llm.near_duplicates import drop_near_duplicates
from shelfspark.llm.quality import filter_by_quality
from shelfspark.llm.queries import TRAINING_MIX, read_table, tokenize_to_shards
from shelfspark.session import build_session
from shelfspark.sources.storage import new_work_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs, SimilarityConfig(width=5, percent=80))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document sampled twice produces two rows."""
    return mix(docs, TRAINING_MIX)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, shards: str | None = None
) -> DataFrame:
    """Write token IDs to a new ``shards`` directory and return each row's location in the shards."""
    return tokenize_to_shards(docs, shards or new_work_dir(spark, "tokens"))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the last stage's output.

    Stage tables and ``shards`` are written under ``output``, a new directory that must be accessible
    to every executor. It defaults to a work directory in the cluster's shared storage.
    """
    output = output or new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        options = {"shards": f"{output}/shards"} if stage is write_token_ids else {}
        stage(spark, docs, sf_dir, **options).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def main() -> None:
    """Parse command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--tables", required=True, help="holds the documents and the benchmark"
    )
    parser.add_argument("--output", required=True, help="a new folder for the results")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.tables, options.output)


if __name__ == "__main__":
    main()
