"""Per-host one-second snapshots and the filters in front of the controller.

A snapshot pivots a host's window into four readings, each the value of the
last-arriving record (highest ``seq``) of its metric. The pick is
``max_by(value, seq)`` restricted to the metric's records, so Spark
aggregates partially before the shuffle (one row per host, second and input
partition leaves the map side) and the result does not depend on the order
rows arrive in. Identical repeated records cannot change it either, so the
snapshot path needs no deduplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.config import DEFAULT_SETTINGS, ControllerSettings

# The four readings the controller looks at: metric name -> (plugin, type_instance).
READINGS = {
    "mem_free": ("memory", "free"),
    "mem_cached": ("memory", "cached"),
    "disk_free": ("df", "free"),
    "disk_used": ("df", "used"),
}

SNAPSHOT_COLUMNS = ["host", "window_start", "mem_free", "mem_cached", "disk_free", "disk_used"]


def reading_is(metric: str) -> Column:
    plugin, type_instance = READINGS[metric]
    return (F.col("plugin") == F.lit(plugin)) & (F.col("type_instance") == F.lit(type_instance))


def metric_name() -> Column:
    """Name of the controller reading a record carries, or null."""
    out = None
    for metric in READINGS:
        out = (F.when if out is None else out.when)(reading_is(metric), F.lit(metric))
    return out


def select_metrics(metrics: DataFrame) -> DataFrame:
    """Records of the four controller readings, named in ``metric``.

    Plugin and type instance are compared exactly; plugin instance and type
    are not looked at, so any mount's ``df/used`` counts.
    """
    return metrics.withColumn("metric", metric_name()).where(F.col("metric").isNotNull())


def window_start_of(event_time: Column) -> Column:
    """One-second tumbling window start; event times are whole seconds already."""
    return event_time


def latest_reading(metric: str, condition: Column | None = None, order: str = "seq") -> Column:
    """Value of the last-arriving record of ``metric`` in the group (null if none)."""
    cond = reading_is(metric) if condition is None else condition
    return F.max_by(F.col("value"), F.when(cond, F.col(order))).alias(metric)


def snapshot_aggregates(disk_used_condition: Column | None = None, order: str = "seq") -> list[Column]:
    return [
        latest_reading("mem_free", order=order),
        latest_reading("mem_cached", order=order),
        latest_reading("disk_free", order=order),
        latest_reading("disk_used", disk_used_condition, order=order),
    ]


def host_snapshots(
    metrics: DataFrame, disk_used_condition: Column | None = None, order: str = "seq"
) -> DataFrame:
    """One row per (host, window) with at least one valid record.

    ``disk_used_condition`` narrows which records supply ``disk_used`` (for
    example a single mount); by default any ``df/used`` record does.
    ``order`` names the arrival-order column (``seq``, or a (seq, pos)
    struct when every object of a batched message counts).
    """
    return metrics.groupBy(
        F.col("host"), window_start_of(F.col("event_time")).alias("window_start")
    ).agg(*snapshot_aggregates(disk_used_condition, order))


def is_present(reading: Column) -> Column:
    """A reading the controller can use: reported and not the -1 sentinel."""
    return reading.isNotNull() & (reading != F.lit(-1))


def complete_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots with both free memory and used disk present."""
    return snapshots.where(is_present(F.col("mem_free")) & is_present(F.col("disk_used")))


def incomplete_windows(snapshots: DataFrame) -> DataFrame:
    """Snapshots the controller skips, with which reading was missing."""
    no_free = ~F.coalesce(is_present(F.col("mem_free")), F.lit(False))
    no_used = ~F.coalesce(is_present(F.col("disk_used")), F.lit(False))
    return snapshots.select(
        "host", "window_start", no_free.alias("no_free"), no_used.alias("no_used")
    ).where(F.col("no_free") | F.col("no_used"))


def outside_deadband(
    mem_free: Column, settings: ControllerSettings = DEFAULT_SETTINGS, set_point: Column | None = None
) -> Column:
    """Free memory at least the deadband away from the set point (exact integers)."""
    r = F.lit(settings.set_point) if set_point is None else set_point
    difference, band = F.try_subtract(mem_free, r), F.lit(settings.deadband_bytes)
    # a difference beyond 64 bits is far outside any deadband
    return F.coalesce((difference >= band) | (difference <= -band), mem_free.isNotNull() & r.isNotNull())


def deadband_windows(snapshots: DataFrame, settings: ControllerSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Complete snapshots the controller acts on."""
    return complete_snapshots(snapshots).where(outside_deadband(F.col("mem_free"), settings))
