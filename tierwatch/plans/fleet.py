"""Jobs over the fleet tables: inventory and saved controller sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwatch.operators import fleet
from tierwatch.operators.decode import valid_records
from tierwatch.sources.tables import read_host_inventory, read_size_checkpoints
from tierwatch.sources.topic import read_metric_messages


def current_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One in-service inventory record per normalized host name."""
    return fleet.current_inventory(read_host_inventory(spark, tables_dir))


def inventory_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory records unusable as controller settings, with their problems."""
    return fleet.inventory_validation(read_host_inventory(spark, tables_dir))


def inventory_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts sending metrics without an in-service record, and in-service machines that send nothing."""
    senders = (
        valid_records(read_metric_messages(spark, tables_dir))
        .select(fleet.normalized_host(F.col("host")).alias("host"))
        .distinct()
        .withColumn("_sends", F.lit(True))
    )
    known = fleet.current_inventory(read_host_inventory(spark, tables_dir)).select(
        "host", F.lit(True).alias("_known")
    )
    both = senders.join(known, "host", "full")
    return both.where(F.col("_sends").isNull() | F.col("_known").isNull()).select(
        "host", F.when(F.col("_known").isNull(), "no_inventory").otherwise("no_metrics").alias("side")
    )


def latest_checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved controller size each host resumes from."""
    return fleet.checkpoint_per_host(read_size_checkpoints(spark, tables_dir))


# Jobs of this module: functions of (spark, tables_dir).
JOBS = [
    "current_inventory",
    "inventory_validation",
    "inventory_mismatches",
    "latest_checkpoints",
]
