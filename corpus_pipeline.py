"""From raw documents to a training mixture, one operator after the other.

Each stage takes (spark, docs, tables), where ``tables`` is a folder of corpus
tables, and returns the documents that go on.  A stage's result is written as
Parquet and read again before the next one starts, so that a lost executor
costs a stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewflow.llm import decontamination, language_id, mixing, near_duplicates, secret_scans
from brewflow.session import scratch_path
from brewflow.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tell each document's language; leave out those in none that the labelled ones are in."""
    return language_id.keep_known_languages(docs, language_id.learn(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    return decontamination.drop_leaks(docs, read_table(spark, tables, "benchmark"))


def no_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take credentials out of the texts."""
    return secret_scans.remove_secrets(docs)


def mixture(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take each source's documents up to its target, its languages as even as
    they can be, dealt to output shards."""
    return mixing.mixed_documents(docs, part="lang")


STAGES = [
    ("language_id", known_languages),
    ("near_duplicates", one_of_each),
    ("decontamination", no_benchmarks),
    ("secret_scans", no_secrets),
    ("source_mixture", mixture),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the stages to the folder's documents; returns the mixture."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
