"""The batch monitor: raw topic in, per-host controller trace and eviction signals out.

Plan shape: scan and decode (narrow) -> partial aggregate -> shuffle on
(host, second) -> snapshots -> filters and stateless controller terms ->
shuffle on host -> ordered per-host walk -> signals. Only the walk runs in
Python, on at most one row per host and second.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwatch.config import DEFAULT_SETTINGS, ControllerSettings
from tierwatch.operators import controller as ctl
from tierwatch.operators import snapshots as snap
from tierwatch.operators.decode import decode_records, valid_records
from tierwatch.operators.fleet import checkpoint_per_host, inventory_settings
from tierwatch.sources.tables import read_host_inventory, read_size_checkpoints
from tierwatch.sources.sinks import signal_records, write_topic
from tierwatch.sources.storage import materialize, new_work_dir
from tierwatch.sources.topic import RECORD_IDENTITY, read_metric_messages

SIGNAL_COLUMNS = ["host", "window_start", "size_bytes", "evict_bytes"]
RAMDISK_MOUNT = "mnt-ramdisk"


# ---------------------------------------------------------------- building blocks


def ramdisk_used(mount: str = RAMDISK_MOUNT) -> Column:
    """Records of the bytes used on one mount."""
    return (
        (F.col("plugin") == F.lit("df"))
        & (F.col("plugin_instance") == F.lit(mount))
        & (F.col("type") == F.lit("df_complex"))
        & (F.col("type_instance") == F.lit("used"))
    )


def snapshots_from_messages(
    messages: DataFrame,
    *,
    all_objects: bool = False,
    disk_used_condition: Column | None = None,
) -> DataFrame:
    """Per-host one-second snapshots straight from Kafka records."""
    records = valid_records(messages, all_objects=all_objects)
    if all_objects:
        # the last arrival wins by seq, then by position in the array
        records = records.withColumn("order", F.struct("seq", "pos"))
        return snap.host_snapshots(records, disk_used_condition, order="order")
    return snap.host_snapshots(records, disk_used_condition)


def controller_trace(
    snapshots: DataFrame,
    settings: ControllerSettings = DEFAULT_SETTINGS,
    host_settings: DataFrame | None = None,
    start_sizes: DataFrame | None = None,
    chunk_seconds: int | None = None,
) -> DataFrame:
    """Run the controller over snapshots: one row per acting window.

    ``start_sizes`` (host, start_size, after) resumes hosts from saved sizes:
    such a host starts at ``start_size`` and only its windows after
    ``after`` count. ``chunk_seconds`` walks each host's history in parallel
    chunks of that length (for very long histories); by default each host
    is one ordered walk.
    """
    # only what the walk and the signals need goes through the shuffle by host
    acting = ctl.acting_windows(snapshots, settings, host_settings).select(
        "host", "window_start", "k", "pressure", "disk_used", "quota_bytes"
    )
    start_size = None
    if start_sizes is not None:
        acting = acting.join(start_sizes, "host", "left").where(
            F.col("after").isNull() | (F.col("window_start") > F.col("after"))
        )
        acting = acting.withColumn("start_size", F.coalesce("start_size", "quota_bytes")).drop("after")
        start_size = "start_size"
    if chunk_seconds:
        return ctl.run_controller_chunked(acting, settings, start_size=start_size, chunk_seconds=chunk_seconds)
    return ctl.run_controller(acting, settings, start_size=start_size)


def signals_from_trace(trace: DataFrame) -> DataFrame:
    return ctl.signals_of(trace)


def monitor_signals(messages: DataFrame, settings: ControllerSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Eviction signals from raw Kafka records with uniform controller settings."""
    return signals_from_trace(controller_trace(snapshots_from_messages(messages), settings))


def topic_snapshots(spark: SparkSession, tables_dir: str, **kwargs) -> DataFrame:
    """Snapshots of the dumped topic of a tables folder."""
    return snapshots_from_messages(read_metric_messages(spark, tables_dir), **kwargs)


def topic_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Controller trace over the dumped topic of a tables folder."""
    return controller_trace(topic_snapshots(spark, tables_dir))


# ---------------------------------------------------------------- jobs


def eviction_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One signal per host window where the controller changes the tier size."""
    return signals_from_trace(topic_trace(spark, tables_dir)).select(*SIGNAL_COLUMNS)


def eviction_signal_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signals as output-topic records: no key, value ``host<TAB>evict_bytes``."""
    from tierwatch.functions.text import signal_line

    signals = eviction_signals(spark, tables_dir)
    return signals.select(
        "host",
        "window_start",
        F.lit(None).cast("binary").alias("key"),
        signal_line(F.col("host"), F.col("evict_bytes")).alias("value"),
    )


def storage_size_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier size before and after every acting window, changed or not."""
    return topic_trace(spark, tables_dir).select(
        "host", "window_start", "size_before", "size_after", "changed"
    )


def final_storage_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host's tier size at the end of the input, with its signal count."""
    snapshots = materialize(topic_snapshots(spark, tables_dir))
    trace = controller_trace(snapshots)
    per_host = trace.groupBy("host").agg(
        F.max_by("size_after", "window_start").alias("final_size"),
        F.count_if("changed").alias("signals"),
        F.max(F.when(F.col("changed"), F.col("window_start"))).alias("last_signal_window"),
    )
    hosts = snapshots.select("host").distinct()
    return hosts.join(per_host, "host", "left").select(
        "host",
        F.coalesce("final_size", F.lit(DEFAULT_SETTINGS.quota_bytes)).cast("long").alias("final_size"),
        F.coalesce("signals", F.lit(0)).cast("long").alias("signals"),
        "last_signal_window",
    )


def eviction_signals_single_mount(
    spark: SparkSession, tables_dir: str, mount: str = RAMDISK_MOUNT
) -> DataFrame:
    """Signals with used disk read from one mount's ``df_complex/used`` only."""
    snapshots = topic_snapshots(spark, tables_dir, disk_used_condition=ramdisk_used(mount))
    return signals_from_trace(controller_trace(snapshots)).select(*SIGNAL_COLUMNS)


def eviction_signals_all_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signals counting every metric object of batched messages."""
    snapshots = topic_snapshots(spark, tables_dir, all_objects=True)
    return signals_from_trace(controller_trace(snapshots)).select(*SIGNAL_COLUMNS)


def eviction_signals_by_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signals with each host's total memory and quota from the inventory."""
    snapshots = materialize(topic_snapshots(spark, tables_dir))
    settings = inventory_settings(snapshots.select("host").distinct(), read_host_inventory(spark, tables_dir))
    trace = controller_trace(snapshots, host_settings=settings)
    return signals_from_trace(trace).select(*SIGNAL_COLUMNS)


def resume_eviction_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signals of a restart: each host continues from its latest saved size."""
    saved = read_size_checkpoints(spark, tables_dir)
    trace = materialize(controller_trace(topic_snapshots(spark, tables_dir), start_sizes=_starts(saved)))
    path = os.path.join(new_work_dir(spark, "resumed-sizes"), "size_checkpoints")
    save_sizes(spark, saved.unionByName(final_checkpoint_rows(trace, next_checkpoint_id(saved))), path)
    return signals_from_trace(trace).select(*SIGNAL_COLUMNS)


def _starts(checkpoints: DataFrame) -> DataFrame:
    """Where each host continues: its latest saved size, after the window that it includes."""
    return checkpoint_per_host(checkpoints).select(
        "host", F.col("size_bytes").alias("start_size"), F.col("window_start").alias("after")
    )


def next_checkpoint_id(checkpoints: DataFrame) -> int:
    return checkpoints.select(F.coalesce(F.max("checkpoint_id") + 1, F.lit(0))).first()[0]


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Versions of a stored table of saved sizes that were written to the end."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "version=*/_SUCCESS")
    files = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hadoop)
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in files or [])


def read_saved_sizes(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest version of the saved sizes in ``path``, a row per host; None if there is none."""
    versions = _versions(spark, path)
    return spark.read.parquet(os.path.join(path, f"version={versions[-1]}")) if versions else None


def save_sizes(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Upsert size_checkpoints rows into the saved sizes in ``path``: each host keeps its latest.

    The merged table is written as a new version beside the old ones. Readers
    take the newest complete one, so a run that fails midway changes nothing.
    """
    stored, versions = read_saved_sizes(spark, path), _versions(spark, path)
    merged = checkpoint_per_host(rows if stored is None else stored.unionByName(rows))
    merged.write.parquet(os.path.join(path, f"version={versions[-1] + 1 if versions else 0}"))


def final_checkpoint_rows(trace: DataFrame, first_id: int = 0) -> DataFrame:
    """Each host's final size and last acting window, as new size_checkpoints rows."""
    last = trace.groupBy("host").agg(
        F.max("window_start").alias("window_start"),
        F.max_by("size_after", "window_start").alias("size_bytes"),
    )
    return new_checkpoint_rows(last, first_id)


def new_checkpoint_rows(sizes: DataFrame, first_id: int = 0) -> DataFrame:
    """(host, window_start, size_bytes) as size_checkpoints rows written now.

    Ids are ``first_id`` plus a unique increasing number, assigned without a
    shuffle; the newest window_start of a host is the size it resumes from.
    """
    return sizes.select(
        (F.lit(first_id) + F.monotonically_increasing_id()).cast("long").alias("checkpoint_id"),
        "host",
        "window_start",
        F.col("size_bytes").cast("long").alias("size_bytes"),
        F.current_timestamp().alias("written_at"),
    )


def run_eviction_signals(
    spark: SparkSession,
    messages: DataFrame,
    signals_path: str,
    rejects_path: str,
    *,
    lines_path: str | None = None,
    bootstrap_servers: str | None = None,
    topic_out: str | None = None,
    checkpoints: DataFrame | None = None,
    checkpoints_path: str | None = None,
    settings: ControllerSettings = DEFAULT_SETTINGS,
    chunk_seconds: int | None = None,
) -> None:
    """The batch monitor with its outputs.

    Decodes the records once (persisted for the jobs below), sets invalid
    records aside in ``rejects_path`` instead of failing, writes signals to
    ``signals_path`` and ``host<TAB>bytes`` records to the output topic (or
    ``lines_path``). With ``checkpoints`` every host resumes from its latest
    saved size, and with ``checkpoints_path`` each host's final size and last
    window are upserted there for the next run (``read_saved_sizes``).
    """
    decoded = decode_records(messages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects = decoded.where(F.col("reason").isNotNull()).dropDuplicates(RECORD_IDENTITY)
        rejects.select(
            "seq", "partition", "offset", "timestamp", F.col("payload").alias("value"), "reason"
        ).write.mode("append").parquet(rejects_path)
        snapshots = snap.host_snapshots(decoded.where(F.col("reason").isNull()))
        starts = None if checkpoints is None else _starts(checkpoints)
        trace = controller_trace(snapshots, settings, start_sizes=starts, chunk_seconds=chunk_seconds).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        signals = signals_from_trace(trace).select(*SIGNAL_COLUMNS)
        signals.write.mode("append").parquet(signals_path)
        write_topic(signal_records(signals), path=lines_path, bootstrap_servers=bootstrap_servers, topic=topic_out)
        if checkpoints_path is not None:
            first_id = 0 if checkpoints is None else next_checkpoint_id(checkpoints)
            save_sizes(spark, final_checkpoint_rows(trace, first_id), checkpoints_path)
        trace.unpersist()
    finally:
        decoded.unpersist()


def sizes_as_of(spark: SparkSession, tables_dir: str, t: dt.datetime | None = None) -> DataFrame:
    """Every host's tier size as of moment ``t``.

    Windows after ``t`` play no part. Without ``t`` the lookup is at the
    midpoint of the snapshot span, found by a scalar subquery.
    """
    snapshots = materialize(topic_snapshots(spark, tables_dir))
    if t is None:
        span = snapshots.select(
            F.timestamp_seconds(
                F.floor(
                    (F.unix_seconds(F.min("window_start")) + F.unix_seconds(F.max("window_start"))) / 2
                )
            )
        )
        cutoff = span.scalar()
    else:
        cutoff = F.lit(t).cast("timestamp")
    before = snapshots.where(F.col("window_start") <= cutoff)
    trace = controller_trace(before)
    per_host = trace.groupBy("host").agg(F.max_by("size_after", "window_start").alias("size"))
    last = before.groupBy("host").agg(F.max("window_start").alias("last_window"))
    return last.join(per_host, "host", "left").select(
        "host",
        F.coalesce("size", F.lit(DEFAULT_SETTINGS.quota_bytes)).cast("long").alias("size_bytes"),
        "last_window",
    )


# Tuning grid of the what-if sweep: gains and target utilizations.
SWEEP_GAINS = (0.25, 0.5, 1.0)
SWEEP_TARGETS = (0.90, 0.95)


def controller_parameter_sweep(
    spark: SparkSession,
    tables_dir: str,
    gains: tuple[float, ...] = SWEEP_GAINS,
    targets: tuple[float, ...] = SWEEP_TARGETS,
) -> DataFrame:
    """Rerun the controller over the same complete snapshots for a grid of settings.

    The grid is a handful of settings, so the complete snapshots are
    replicated once per setting and every (setting, host) is walked as its
    own key: the walk partitions and sorts on (gain, target, host).
    """
    from tierwatch.functions.controller import controller_terms, eviction_bytes, f32_lit

    complete = materialize(snap.complete_snapshots(topic_snapshots(spark, tables_dir)))
    parts = []
    for g in gains:
        for r in targets:
            s = DEFAULT_SETTINGS.with_(gain=g, target=r)
            acting = complete.where(snap.outside_deadband(F.col("mem_free"), s))
            terms = controller_terms(F.col("mem_free"), s)
            parts.append(
                acting.select(
                    f32_lit(g).alias("gain"),
                    f32_lit(r).alias("target"),
                    "host",
                    "window_start",
                    "disk_used",
                    F.lit(s.quota_bytes).cast("long").alias("quota_bytes"),
                    terms["pressure"].alias("pressure"),
                    terms["k"].alias("k"),
                )
            )
    acting_all = parts[0]
    for p in parts[1:]:
        acting_all = acting_all.unionByName(p)
    trace = ctl.run_controller(acting_all, DEFAULT_SETTINGS, keys=["gain", "target", "host"])
    evicted = eviction_bytes(F.col("size_after"), F.col("pressure"), F.col("disk_used"), F.col("quota_bytes"))
    per_key = trace.groupBy("gain", "target", "host").agg(
        F.max_by("size_after", "window_start").alias("final_size"),
        F.count_if("changed").alias("signals"),
        F.sum(F.when(F.col("changed"), evicted)).alias("evict_bytes_sum"),
    )
    # every (setting, host) pair: each host row fans out over the few settings
    grid = F.array(*[F.struct(f32_lit(g).alias("gain"), f32_lit(r).alias("target")) for g in gains for r in targets])
    keys = complete.select("host").distinct().select("host", F.inline(grid))
    return (
        keys.join(per_key, ["gain", "target", "host"], "left")
        .select(
            "gain",
            "target",
            "host",
            F.coalesce("signals", F.lit(0)).cast("long").alias("signals"),
            F.coalesce("evict_bytes_sum", F.lit(0)).cast("long").alias("evict_bytes_sum"),
            F.coalesce("final_size", F.lit(DEFAULT_SETTINGS.quota_bytes)).cast("long").alias("final_size"),
        )
    )


# Jobs of this module: functions of (spark, tables_dir).
JOBS = [
    "eviction_signals",
    "eviction_signal_lines",
    "storage_size_trace",
    "final_storage_sizes",
    "eviction_signals_single_mount",
    "eviction_signals_all_objects",
    "eviction_signals_by_inventory",
    "resume_eviction_signals",
    "sizes_as_of",
    "controller_parameter_sweep",
]
