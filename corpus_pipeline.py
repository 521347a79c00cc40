"""Prepare a text corpus for training: the stages, and a function that runs them in turn.

Each stage takes ``(spark, docs, data_dir)`` and returns a table; all but the
last return the columns of the documents.  ``data_dir`` holds the tables that a
stage needs besides the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spillway.llm import decontaminate, language, near_duplicates, packing, secrets
from spillway.session import read_table, run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those in no language that the labelled ones teach."""
    return language.keep_identified(docs, language.train_network(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id."""
    return near_duplicates.keep_first_copies(docs, run_dir(spark, "near_duplicates"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, edited or not."""
    return decontaminate.drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mask."""
    return secrets.mask_secrets(docs, secrets.train_from_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.pack_documents(docs, packing.vocabulary_file())


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret masking", mask_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents in ``data_dir``.

    Every stage's result is written to the shared working folder and read back,
    so a lost executor never costs an earlier stage.
    """
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
