"""How well the control loop works: its delay, whether hosts obey, what late records cost, and stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwatch.functions.time import utc_hour_start
from tierwatch.operators import snapshots as snap
from tierwatch.operators.decode import valid_records
from tierwatch.plans.lateness import windows_with_and_without_late
from tierwatch.plans.monitor import SIGNAL_COLUMNS, controller_trace, ramdisk_used, signals_from_trace
from tierwatch.plans.topic import metric_values_long
from tierwatch.sources.storage import materialize, new_work_dir
from tierwatch.sources.topic import read_metric_messages

SERIES = ["host", "plugin", "plugin_instance", "type", "type_instance", "value_index", "dsname", "dstype"]
#: Data source types whose readings count up and are stored as rates.
COUNTER_TYPES = ("derive", "counter")


def _snapshots_with(spark: SparkSession, tables_dir: str, extra) -> DataFrame:
    """The controller's snapshots with one more aggregate per host window, computed once."""
    records = valid_records(read_metric_messages(spark, tables_dir))
    per_window = records.groupBy("host", F.col("event_time").alias("window_start"))
    return materialize(per_window.agg(*snap.snapshot_aggregates(), extra))


def signal_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per signal, the time from its window's end to the record that moved the watermark there.

    That is the first record, by broker time, of any host whose event time
    lies two seconds or more after the window's start. The first arrival at
    or after each second is a running minimum, taken within UTC hours and
    over one value per hour, so no task sees more than the seconds of an
    hour or the hours of the input.
    """
    snapshots = _snapshots_with(spark, tables_dir, F.min("timestamp").alias("arrived"))
    signals = materialize(signals_from_trace(controller_trace(snapshots)).select("host", "window_start"))
    closes = F.timestamp_seconds(F.unix_seconds("window_start") + 2)
    asked = signals.select(closes.alias("second"), F.lit(None).cast("timestamp").alias("arrived"))
    seconds = (
        snapshots.select(F.col("window_start").alias("second"), "arrived")
        .union(asked)
        .groupBy("second")
        .agg(F.min("arrived").alias("arrived"))
        .withColumn("hour", utc_hour_start(F.col("second")))
    )
    later_hours = Window.orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = seconds.groupBy("hour").agg(F.min("arrived").alias("first")).select(
        "hour", F.min("first").over(later_hours).alias("later")
    )
    in_hour = Window.partitionBy("hour").orderBy(F.desc("second"))
    closing = seconds.withColumn("arrived", F.min("arrived").over(in_hour)).join(hours, "hour").select(
        "second", F.least("arrived", "later").alias("closed_at")
    )
    ended = (F.unix_seconds("window_start") + 1) * 1_000_000
    return signals.withColumn("second", closes).join(closing, "second", "left").select(
        "host",
        "window_start",
        "closed_at",
        F.floor((F.unix_micros("closed_at") - ended) / 1000).cast("long").alias("latency_ms"),
    )


def eviction_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per signal, how long until the use of the host's ramdisk fits the size that was set.

    The search ends at the host's next signal.
    """
    used = F.max_by("value", F.when(ramdisk_used(), F.col("seq")))
    snapshots = _snapshots_with(spark, tables_dir, F.nullif(used, F.lit(-1)).alias("tier_used"))
    signals = signals_from_trace(controller_trace(snapshots)).select(
        "host", "window_start", "size_bytes", F.col("window_start").alias("signal")
    )
    so_far = Window.partitionBy("host").orderBy("window_start")
    windows = snapshots.select("host", "window_start", "tier_used").join(signals, ["host", "window_start"], "left")
    under = windows.select(
        "host",
        "window_start",
        "tier_used",
        F.last("signal", ignorenulls=True).over(so_far).alias("signal"),
        F.last("size_bytes", ignorenulls=True).over(so_far).alias("size_bytes"),
    ).where("signal is not null")
    return (
        under.groupBy("host", "signal", "size_bytes")
        .agg(
            F.max(F.when(F.col("window_start") == F.col("signal"), F.col("tier_used"))).alias("tier_used"),
            F.min(F.when(F.col("tier_used") <= F.col("size_bytes"), F.col("window_start"))).alias("obeyed_at"),
        )
        .select(
            "host",
            F.col("signal").alias("window_start"),
            "size_bytes",
            "tier_used",
            "obeyed_at",
            (F.unix_seconds("obeyed_at") - F.unix_seconds("signal")).alias("wait_seconds"),
        )
    )


def signal_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signals of a full replay beside those of a live run, which never sees late records.

    Each side walks its own sizes, so one dropped record can change all
    later signals of its host. A side without a signal in a window is null.
    """
    windows = materialize(windows_with_and_without_late(spark, tables_dir))

    def signals(suffix: str, names: list[str]) -> DataFrame:
        readings = [F.col(f"{metric}{suffix}").alias(metric) for metric in ("mem_free", "disk_used")]
        trace = controller_trace(windows.select("host", "window_start", *readings))
        return signals_from_trace(trace).select(*SIGNAL_COLUMNS).toDF("host", "window_start", *names)

    replay = signals("", ["size_bytes", "evict_bytes"])
    live = signals("_on_time", ["live_size_bytes", "live_evict_bytes"])
    return replay.join(live, ["host", "window_start"], "full")


def minutes_of(values: DataFrame) -> DataFrame:
    """Readings (series columns, seq, event_time, amount) as one row per series and UTC minute.

    Counters become rates per second between successive readings; a reading
    below its predecessor is a restart and gives no rate. A series has at
    most one reading per second here, whatever the volume of the topic.
    """
    readings = values.where("amount is not null").groupBy(*SERIES, "event_time").agg(F.max_by("amount", "seq").alias("amount"))
    series = Window.partitionBy(*SERIES).orderBy("event_time")
    grown = F.col("amount") - F.lag("amount").over(series)
    seconds = F.unix_seconds("event_time") - F.unix_seconds(F.lag("event_time").over(series))
    rate = F.when(grown >= 0, grown.cast("double") / seconds)
    counts_up = F.coalesce(F.col("dstype").isin(*COUNTER_TYPES), F.lit(False))
    sample = F.when(counts_up, rate).otherwise(F.col("amount").cast("double"))
    epoch = F.unix_seconds("event_time")
    minute = F.timestamp_seconds(epoch - F.pmod(epoch, F.lit(60)))
    sampled = readings.select(*SERIES, minute.alias("minute"), sample.alias("sample")).where("sample is not null")
    return sampled.groupBy(*SERIES, "minute").agg(
        F.count("*").alias("samples"),
        F.min("sample").alias("min_value"),
        F.max("sample").alias("max_value"),
        F.avg("sample").alias("avg_value"),
    )


def metric_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All metrics downsampled to minutes, written as a table and read back."""
    table = new_work_dir(spark, "metric-minutes")
    minutes_of(metric_values_long(spark, tables_dir)).write.parquet(table)
    return spark.read.parquet(table)


# Jobs of this module: functions of (spark, tables_dir).
JOBS = ["signal_latency", "eviction_compliance", "signal_reconciliation", "metric_minutes"]
