"""Prepares a document corpus for training: filter, deduplicate, decontaminate, mask secrets, pack.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as Parquet in the session's checkpoint folder and read again for the
next stage. All stages but the last keep the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tierwatch.llm import decontamination, near_duplicates, packing, secrets, toxicity
from tierwatch.sources.storage import new_work_dir
from tierwatch.sources.tables import read_table

#: Percentage of their five-word shingles that two documents share at least when one of them is left out.
NEAR_COPY_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes documents that the toxicity model rejects."""
    return toxicity.drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs, NEAR_COPY_PERCENT)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Masks credentials in the texts."""
    return secrets.mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the remaining documents into training sequences."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
