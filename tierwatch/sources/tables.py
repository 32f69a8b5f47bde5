"""Named Parquet tables in one folder: ``<tables_dir>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_host_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "host_inventory")


def read_size_checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "size_checkpoints")
