"""Jobs for planning: forecasts and shifts of free memory, a closed-loop backtest, and quotas that fit."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwatch.config import DEFAULT_SETTINGS, ControllerSettings
from tierwatch.functions.controller import LONG_MAX, LONG_MIN, judged, under_pressure
from tierwatch.operators import snapshots as snap
from tierwatch.operators.controller import with_host_settings
from tierwatch.operators.fleet import inventory_settings
from tierwatch.operators.forecast import SHIFT_PENALTY, LevelShifts, MemoryForecast
from tierwatch.operators.walk import walk_hosts
from tierwatch.plans.monitor import RAMDISK_MOUNT, ramdisk_used, topic_snapshots
from tierwatch.sources.storage import materialize
from tierwatch.sources.tables import read_host_inventory


def _seconds() -> Column:
    return F.unix_seconds("window_start").alias("second")


def forecasts(complete: DataFrame, settings: ControllerSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each host's free memory a minute after its last complete snapshot (see ``free_memory_forecast``)."""
    walked = walk_hosts(complete.select("host", _seconds(), "mem_free"), ["second", "mem_free"], MemoryForecast, "last long, forecast double, rmse double")
    return walked.select(
        "host",
        F.timestamp_seconds("last").alias("last_window"),
        "forecast",
        "rmse",
        (F.col("forecast") < settings.set_point).alias("pressure_expected"),
    )


def free_memory_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host's free memory a minute ahead, the error such forecasts had so far, and whether it runs short."""
    return forecasts(snap.complete_snapshots(topic_snapshots(spark, tables_dir)))


def level_shifts(complete: DataFrame, penalty: float = SHIFT_PENALTY) -> DataFrame:
    """Lasting shifts of free memory in complete snapshots (see ``memory_level_shifts``)."""
    rows = complete.select("host", _seconds(), "mem_free")
    walked = walk_hosts(rows, ["second", "mem_free"], partial(LevelShifts, penalty), "second long, free_before double, free_after double")
    return walked.select("host", F.timestamp_seconds("second").alias("shift_at"), "free_before", "free_after")


def memory_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When a host's free memory moved to another level for good, with the means before and after."""
    return level_shifts(snap.complete_snapshots(topic_snapshots(spark, tables_dir)))


class ClosedLoop:
    """The controller on a host that obeys: bytes above the tier's size leave the disk and become free memory."""

    def __init__(self, settings: ControllerSettings = DEFAULT_SETTINGS) -> None:
        self.settings = settings
        self.size = self.smallest = settings.quota_bytes
        self.windows = self.recorded = self.simulated = self.signals = self.evicted = 0

    def see(self, _second: int, mem_free: int, disk_used: int) -> None:
        quota = self.settings.quota_bytes
        freed = max(0, disk_used - self.size)
        free, use = mem_free + freed, disk_used - freed
        self.windows += 1
        self.recorded += under_pressure(mem_free, self.settings)
        pressure = under_pressure(free, self.settings)
        self.simulated += pressure
        size = min(quota, max(0, self.size + judged(free, self.settings) * self.settings.block_bytes))
        if size != self.size:
            self.signals += 1
            self.evicted += quota - size + (quota - use if pressure else 0)
            self.size, self.smallest = size, min(self.smallest, size)

    def rows(self) -> Iterator[tuple[int, ...]]:
        evicted = max(LONG_MIN, min(LONG_MAX, self.evicted))
        yield self.windows, self.recorded, self.simulated, self.signals, evicted, self.smallest, self.size


def backtest(complete: DataFrame, settings: ControllerSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The closed loop over complete snapshots, a row per host (see ``controller_backtest``)."""
    schema = ", ".join(
        f"{c} long" for c in ("windows", "recorded_pressure", "simulated_pressure", "signals", "evict_bytes_sum", "min_size", "final_size")
    )
    columns = ["second", "mem_free", "disk_used"]
    return walk_hosts(complete.select("host", _seconds(), "mem_free", "disk_used"), columns, partial(ClosedLoop, settings), schema)


def _ramdisk_snapshots(spark: SparkSession, tables_dir: str, mount: str) -> DataFrame:
    return snap.complete_snapshots(topic_snapshots(spark, tables_dir, disk_used_condition=ramdisk_used(mount)))


def controller_backtest(spark: SparkSession, tables_dir: str, mount: str = RAMDISK_MOUNT) -> DataFrame:
    """How much memory pressure remains if hosts obey and evicted bytes become free memory."""
    return backtest(_ramdisk_snapshots(spark, tables_dir, mount))


def fitting_quotas(complete: DataFrame, block_bytes: int, share: float = 0.01) -> DataFrame:
    """Per host, the largest tier that exceeds the room for it in at most ``share`` of the windows.

    ``complete`` has host settings. Room is counted in blocks, at most one row per host and block size
    before the shuffle, so a long history costs no more there than a short one.
    """
    # decimals: the sum of extreme readings may pass 64 bits
    exact = [F.col(c).cast("decimal(20,0)") for c in ("mem_free", "disk_used", "set_point")]
    most = F.floor(F.col("total_mem_bytes") / block_bytes)
    block = F.greatest(F.lit(-1), F.least(most, F.floor((exact[0] + exact[1] - exact[2]) / block_bytes))).cast("long")
    rooms = complete.groupBy("host", "quota_bytes", block.alias("block")).agg(F.count("*").alias("n"))
    # a tier of the next larger room exceeds this one's windows and all with less room
    upto = Window.partitionBy("host").orderBy("block")
    counted = rooms.select(
        "host", "quota_bytes", "block", "n", F.coalesce(F.sum("n").over(upto.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("less")
    )
    totals = counted.withColumn("windows", F.sum("n").over(Window.partitionBy("host")))
    fits = F.when(F.col("less") <= F.col("windows") * share + 1e-9, F.greatest(F.col("block"), F.lit(0)) * block_bytes)
    return totals.groupBy("host").agg(
        F.first("windows").alias("windows"), F.first("quota_bytes").alias("quota_bytes"), F.max(fits).cast("long").alias("fitting_bytes")
    )


def quota_rightsizing(spark: SparkSession, tables_dir: str, share: float = 0.01, mount: str = RAMDISK_MOUNT) -> DataFrame:
    """The largest in-memory tier each host could have held while keeping its free-memory target."""
    complete = materialize(_ramdisk_snapshots(spark, tables_dir, mount))
    hosts = inventory_settings(complete.select("host").distinct(), read_host_inventory(spark, tables_dir))
    return fitting_quotas(with_host_settings(complete, DEFAULT_SETTINGS, hosts), DEFAULT_SETTINGS.block_bytes, share)


# Jobs of this module: functions of (spark, tables_dir).
JOBS = ["free_memory_forecast", "memory_level_shifts", "controller_backtest", "quota_rightsizing"]
