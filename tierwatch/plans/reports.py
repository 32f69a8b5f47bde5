"""Reports over snapshots, controller terms and signals.

All are aggregations or per-host window functions on tables that hold at
most one row per host and second, downstream of the partial aggregation
of the raw topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwatch.config import DEFAULT_SETTINGS
from tierwatch.functions.controller import pressure_flag, used_memory_f32, utilization_f32
from tierwatch.functions.time import utc_hour_start
from tierwatch.operators import controller as ctl
from tierwatch.operators import snapshots as snap
from tierwatch.plans.monitor import controller_trace, topic_snapshots
from tierwatch.sources.storage import materialize

Q = DEFAULT_SETTINGS.quota_bytes


def _signals_with_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    trace = controller_trace(topic_snapshots(spark, tables_dir))
    return ctl.signals_of(trace, extra=["pressure", "disk_used"])


def host_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-host one-second snapshots of the four controller readings."""
    return topic_snapshots(spark, tables_dir).select(*snap.SNAPSHOT_COLUMNS)


def complete_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots with free memory and used disk both present."""
    return snap.complete_snapshots(topic_snapshots(spark, tables_dir)).select(*snap.SNAPSHOT_COLUMNS)


def deadband_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete snapshots outside the deadband: the windows the controller acts on."""
    return snap.deadband_windows(topic_snapshots(spark, tables_dir)).select(*snap.SNAPSHOT_COLUMNS)


def incomplete_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows the controller skips, with the missing reading flagged."""
    return snap.incomplete_windows(topic_snapshots(spark, tables_dir))


def controller_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stateless controller terms of every acting window."""
    acting = ctl.acting_windows(topic_snapshots(spark, tables_dir))
    return acting.select("host", "window_start", "mem_free", "used_f", "util", "pressure", "delta", "k")


def free_above_total_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acting windows reporting more free memory than the configured host total."""
    total = DEFAULT_SETTINGS.total_mem_bytes
    acting = snap.deadband_windows(topic_snapshots(spark, tables_dir))
    return acting.where(F.col("mem_free") > F.lit(total)).select(
        "host", "window_start", "mem_free", (F.col("mem_free") - F.lit(total)).alias("excess")
    )


def monitor_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet-wide counts from windows to signals, clamp hits and total eviction bytes."""
    return funnel_of(materialize(topic_snapshots(spark, tables_dir)))


def funnel_of(snapshots: DataFrame) -> DataFrame:
    complete = snap.is_present(F.col("mem_free")) & snap.is_present(F.col("disk_used"))
    acting = complete & snap.outside_deadband(F.col("mem_free"))
    window_counts = snapshots.agg(
        F.count("*").alias("windows"),
        F.count_if(complete).alias("complete"),
        F.count_if(acting).alias("outside_deadband"),
    )
    signals = ctl.signals_of(controller_trace(snapshots))
    signal_counts = signals.agg(
        F.count("*").alias("signals"),
        F.count_if(F.col("size_bytes") == 0).alias("at_zero"),
        F.count_if(F.col("size_bytes") == F.lit(Q)).alias("at_quota"),
        F.coalesce(F.sum("evict_bytes"), F.lit(0)).cast("long").alias("evict_bytes_sum"),
    )
    # two one-row aggregates side by side: union them and take each column's max
    both = window_counts.unionByName(signal_counts, allowMissingColumns=True)
    cols = ["windows", "complete", "outside_deadband", "signals", "at_zero", "at_quota", "evict_bytes_sum"]
    return both.agg(*[F.max(c).cast("long").alias(c) for c in cols])


def host_signal_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: signal count, bytes to evict, size range, first and last signal."""
    signals = _signals_with_terms(spark, tables_dir)
    return signals.groupBy("host").agg(
        F.count("*").alias("signals"),
        F.sum("evict_bytes").alias("evict_bytes_sum"),
        F.min("size_bytes").alias("min_size"),
        F.max("size_bytes").alias("max_size"),
        F.min("window_start").alias("first_signal"),
        F.max("window_start").alias("last_signal"),
    )


def hourly_evictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signals and bytes to evict per host and UTC hour."""
    signals = _signals_with_terms(spark, tables_dir)
    return signals.groupBy("host", utc_hour_start(F.col("window_start")).alias("hour")).agg(
        F.count("*").alias("signals"), F.sum("evict_bytes").alias("evict_bytes_sum")
    )


def fleet_eviction_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per second: hosts told to evict, bytes, and how many were under memory pressure."""
    signals = _signals_with_terms(spark, tables_dir)
    return signals.groupBy("window_start").agg(
        F.count("*").alias("hosts"),
        F.sum("evict_bytes").alias("evict_bytes_sum"),
        F.count_if("pressure").alias("pressured"),
    )


def top_evicting_hosts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k hosts asked to evict the most bytes; ties broken by host name.

    ``orderBy(...).limit(k)`` runs as a per-partition top-k and a merge of
    k rows per partition, never a global sort of all hosts.
    """
    totals = _signals_with_terms(spark, tables_dir).groupBy("host").agg(
        F.sum("evict_bytes").alias("evict_bytes_sum")
    )
    top = totals.orderBy(F.desc("evict_bytes_sum"), F.asc("host")).limit(k)
    order = Window.orderBy(F.desc("evict_bytes_sum"), F.asc("host"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "host", "evict_bytes_sum")


def hosts_at_zero_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts whose tier was shrunk to nothing, when, and whether it grew back later."""
    signals = _signals_with_terms(spark, tables_dir)
    zero = F.col("size_bytes") == 0
    per_host = signals.groupBy("host").agg(
        F.min(F.when(zero, F.col("window_start"))).alias("first_zero_window"),
        F.count_if(zero).alias("zero_signals"),
        F.max(F.when(~zero, F.col("window_start"))).alias("_last_positive"),
    )
    return per_host.where(F.col("zero_signals") > 0).select(
        "host",
        "first_zero_window",
        "zero_signals",
        F.coalesce(F.col("_last_positive") > F.col("first_zero_window"), F.lit(False)).alias("recovered"),
    )


def size_oscillations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts with two or more signals, with how often the size direction reversed."""
    signals = _signals_with_terms(spark, tables_dir)
    w = Window.partitionBy("host").orderBy("window_start")
    up = F.col("size_bytes") > F.lag("size_bytes", 1, Q).over(w)
    directed = signals.select("host", "window_start", up.alias("up"))
    flips = directed.select(
        "host", (F.col("up") != F.lag("up").over(w)).alias("reversal")
    )
    per_host = flips.groupBy("host").agg(
        F.count("*").alias("signals"), F.count_if("reversal").alias("reversals")
    )
    return per_host.where(F.col("signals") >= 2)


def out_of_range_evictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signals whose unclamped eviction amount is zero, negative or above the quota."""
    signals = _signals_with_terms(spark, tables_dir)
    return signals.where((F.col("evict_bytes") <= 0) | (F.col("evict_bytes") > F.lit(Q))).select(
        "host", "window_start", "size_bytes", "evict_bytes", "disk_used"
    )


def pressure_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of consecutive pressured seconds per host.

    Gaps and islands: among a host's pressured windows, epoch second minus
    row number is constant exactly along a run of consecutive seconds.
    """
    complete = snap.complete_snapshots(topic_snapshots(spark, tables_dir))
    total = DEFAULT_SETTINGS.total_mem_bytes
    util = utilization_f32(used_memory_f32(F.col("mem_free"), total), total)
    pressured = complete.where(pressure_flag(util, DEFAULT_SETTINGS.target))
    w = Window.partitionBy("host").orderBy("window_start")
    islands = pressured.select(
        "host",
        "window_start",
        "mem_free",
        (F.unix_seconds("window_start") - F.row_number().over(w)).alias("_run"),
    )
    return islands.groupBy("host", "_run").agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_start").alias("episode_end"),
        F.count("*").alias("windows"),
        F.min("mem_free").alias("min_free"),
    ).drop("_run")


def silent_hosts(spark: SparkSession, tables_dir: str, max_gap_seconds: int = 10) -> DataFrame:
    """Gaps of more than ``max_gap_seconds`` between a host's consecutive complete windows."""
    complete = snap.complete_snapshots(topic_snapshots(spark, tables_dir))
    w = Window.partitionBy("host").orderBy("window_start")
    pairs = complete.select(
        "host",
        F.lag("window_start").over(w).alias("gap_start"),
        F.col("window_start").alias("gap_end"),
    )
    gap = F.unix_seconds("gap_end") - F.unix_seconds("gap_start")
    return pairs.where(gap > max_gap_seconds).select("host", "gap_start", "gap_end", gap.alias("gap_seconds"))


def hourly_snapshot_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and UTC hour of complete snapshots: count, free memory range and mean, peak used disk."""
    complete = snap.complete_snapshots(topic_snapshots(spark, tables_dir))
    return complete.groupBy("host", utc_hour_start(F.col("window_start")).alias("hour")).agg(
        F.count("*").alias("windows"),
        F.min("mem_free").alias("min_free"),
        F.max("mem_free").alias("max_free"),
        F.avg("mem_free").alias("avg_free"),
        F.max("disk_used").alias("max_used"),
    )


# Jobs of this module: functions of (spark, tables_dir).
JOBS = [
    "host_snapshots",
    "complete_snapshots",
    "deadband_windows",
    "incomplete_windows",
    "controller_corrections",
    "free_above_total_windows",
    "monitor_funnel",
    "host_signal_summary",
    "hourly_evictions",
    "fleet_eviction_timeline",
    "top_evicting_hosts",
    "hosts_at_zero_size",
    "size_oscillations",
    "out_of_range_evictions",
    "pressure_episodes",
    "silent_hosts",
    "hourly_snapshot_rollup",
]
