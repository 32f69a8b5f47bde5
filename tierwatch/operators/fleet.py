"""Fleet tables: the host inventory and the saved controller sizes.

Both hold a few rows per host, so their shuffles are small next to the
metric topic's; picking one record per host is a grouped ``max`` over a
struct of the tie-breaking columns, which Spark aggregates partially.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.config import BLOCK_BYTES


def normalized_host(host: Column) -> Column:
    """Host name compared across sources: white space trimmed, lower-cased (Unicode-aware)."""
    return F.lower(F.regexp_replace(host, r"(?U)^\s+|\s+$", ""))


def current_inventory(inventory: DataFrame) -> DataFrame:
    """One in-service record per normalized host name.

    The latest ``updated_at`` wins, ties broken by the highest ``asset_id``;
    identical repeated rows count once (the pick is a max, which copies
    cannot change).
    """
    in_service = inventory.where(F.col("retired_at").isNull())
    latest = in_service.groupBy(normalized_host(F.col("host")).alias("host")).agg(
        F.max(
            F.struct(
                F.col("updated_at"),
                F.col("asset_id"),
                F.col("total_mem_bytes"),
                F.col("ramdisk_quota_bytes"),
            )
        ).alias("rec")
    )
    return latest.select(
        "host",
        F.col("rec.asset_id").alias("asset_id"),
        F.col("rec.total_mem_bytes").alias("total_mem_bytes"),
        F.col("rec.ramdisk_quota_bytes").alias("ramdisk_quota_bytes"),
        F.col("rec.updated_at").alias("updated_at"),
    )


def quota_is_block_multiple(quota: Column, block_bytes: int = BLOCK_BYTES) -> Column:
    return (quota > F.lit(0)) & (F.pmod(quota, F.lit(block_bytes)) == F.lit(0))


def inventory_validation(inventory: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Inventory records unusable as controller settings, with their problems as flags."""
    total, quota, host = F.col("total_mem_bytes"), F.col("ramdisk_quota_bytes"), F.col("host")
    records = inventory.dropDuplicates(["asset_id", "updated_at"])
    flags = records.select(
        "asset_id",
        "updated_at",
        "host",
        total.isNull().alias("total_missing"),
        quota.isNull().alias("quota_missing"),
        (quota.isNotNull() & ~quota_is_block_multiple(quota, block_bytes)).alias("quota_not_block"),
        F.coalesce(quota > total, F.lit(False)).alias("quota_over_total"),
        (host != normalized_host(host)).alias("name_not_clean"),
    )
    problem = (
        F.col("total_missing")
        | F.col("quota_missing")
        | F.col("quota_not_block")
        | F.col("quota_over_total")
        | F.col("name_not_clean")
    )
    return flags.where(problem)


def inventory_settings(hosts: DataFrame, inventory: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per monitored host (exact name): total memory and quota from the inventory.

    Names match after normalization. A host without an in-service record,
    with a null size, or with a quota that is not a positive multiple of the
    block gets nulls, so the controller falls back to its defaults.
    """
    current = current_inventory(inventory)
    usable = (
        F.col("total_mem_bytes").isNotNull()
        & F.col("ramdisk_quota_bytes").isNotNull()
        & quota_is_block_multiple(F.col("ramdisk_quota_bytes"), block_bytes)
    )
    settings = current.select(
        F.col("host").alias("norm"),
        F.when(usable, F.col("total_mem_bytes")).alias("total_mem_bytes"),
        F.when(usable, F.col("ramdisk_quota_bytes")).alias("quota_bytes"),
    )
    return hosts.withColumn("norm", normalized_host(F.col("host"))).join(settings, "norm", "left").drop("norm")


def checkpoint_per_host(checkpoints: DataFrame) -> DataFrame:
    """Each host's newest saved size: latest window_start, then written_at, then checkpoint_id."""
    latest = checkpoints.groupBy("host").agg(
        F.max(F.struct("window_start", "written_at", "checkpoint_id", "size_bytes")).alias("rec")
    )
    return latest.select(
        "host",
        F.col("rec.checkpoint_id").alias("checkpoint_id"),
        F.col("rec.window_start").alias("window_start"),
        F.col("rec.size_bytes").alias("size_bytes"),
        F.col("rec.written_at").alias("written_at"),
    )
