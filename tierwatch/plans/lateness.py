"""Late records under a record-at-a-time watermark shared by all hosts.

A record is late when an earlier record, in broker arrival order
(timestamp, then seq), already carried an event time at least two seconds
ahead: a watermark of highest-event-time minus one second had closed its
window. That needs a running maximum over the whole topic in arrival order.
It runs as a parallel prefix scan: a global sort range-partitions the
records, a reliable checkpoint pins the partitions, each partition's
maximum is computed, their exclusive prefix maxima (one number per
partition) seed a streaming scan of every partition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwatch.functions.time import utc_hour_start
from tierwatch.operators import decode as dec
from tierwatch.operators import snapshots as snap
from tierwatch.sources.storage import checkpoint_root
from tierwatch.sources.topic import distinct_records, read_metric_messages

LATE_AFTER_MS = 2000  # window length plus watermark delay
_NONE = np.iinfo(np.int64).min


def _seen_before(seeds: list[int]):
    def scan(batches):
        part, carry = None, _NONE
        for batch in batches:
            parts = batch.column("_part").to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(parts[1:] != parts[:-1]) + 1).tolist(), len(parts)]
            for start, stop in zip(edges, edges[1:]):
                if stop == start:
                    continue
                if parts[start] != part:
                    part = parts[start]
                    carry = seeds[part]
                rows = batch.slice(start, stop - start)
                t = rows.column("_t").to_numpy(zero_copy_only=False)
                running = np.maximum.accumulate(np.concatenate(([carry], t)))
                carry = int(running[-1])
                before = running[:-1]
                seen = pa.array(np.where(before == _NONE, None, before), type=pa.int64())
                yield rows.append_column("max_seen_ms", seen)

    return scan


def arrival_order_max(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Distinct records with ``max_seen_ms``: the highest valid event time (ms) arrived before them."""
    checkpoint_root(spark)
    records = distinct_records(dec.decode_records(messages)).select(
        "timestamp",
        "seq",
        "host",
        "event_time",
        "time_ms",
        F.col("reason").isNull().alias("valid"),
        F.coalesce(F.when(F.col("reason").isNull(), F.col("time_ms")), F.lit(int(_NONE))).alias("_t"),
    )
    # the number of the sorted part stays with its rows, so later plans may merge or add tasks
    ordered = records.orderBy("timestamp", "seq").withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    maxima = ordered.groupBy("_part").agg(F.max("_t").alias("m")).collect()
    part_max = [int(_NONE)] * (1 + max((row["_part"] for row in maxima), default=-1))
    for row in maxima:
        part_max[row["_part"]] = row.m
    seeds, running = [], int(_NONE)
    for m in part_max:
        seeds.append(running)
        running = max(running, m)
    schema = T.StructType(ordered.schema.fields + [T.StructField("max_seen_ms", T.LongType())])
    return ordered.mapInArrow(_seen_before(seeds), schema).drop("_t", "_part")


def _late(spark: SparkSession, tables_dir: str) -> DataFrame:
    scanned = arrival_order_max(spark, read_metric_messages(spark, tables_dir))
    return scanned.where(
        F.col("valid") & (F.col("max_seen_ms") >= F.col("time_ms") + F.lit(LATE_AFTER_MS))
    )


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records that arrived after their window had closed."""
    return _late(spark, tables_dir).select(
        "seq",
        "host",
        "event_time",
        F.timestamp_millis("max_seen_ms").alias("max_seen"),
        (F.col("max_seen_ms") - F.col("time_ms")).alias("lateness_ms"),
    )


def stream_late_row_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a one-second watermark drops as late, per host and UTC hour of event time.

    With the watermark advanced record by record (the finest micro-batching)
    these are exactly the late records; it sizes the watermark delay.
    """
    late = _late(spark, tables_dir)
    return late.groupBy("host", utc_hour_start(F.col("event_time")).alias("hour")).agg(
        F.count("*").alias("dropped_rows"),
        F.max(F.col("max_seen_ms") - F.col("time_ms")).alias("max_lateness_ms"),
    )


def windows_with_and_without_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free memory and used disk of every host window, from all records and without the late ones."""
    late_seqs = _late(spark, tables_dir).select("seq", F.lit(True).alias("_late"))
    records = dec.valid_records(read_metric_messages(spark, tables_dir)).join(late_seqs, "seq", "left")
    on_time = F.col("_late").isNull()
    aggs = []
    for metric in ("mem_free", "disk_used"):
        is_metric = snap.reading_is(metric)
        aggs += [
            F.max_by("value", F.when(is_metric, F.col("seq"))).alias(metric),
            F.max_by("value", F.when(is_metric & on_time, F.col("seq"))).alias(f"{metric}_on_time"),
        ]
    return records.groupBy("host", F.col("event_time").alias("window_start")).agg(*aggs)


def late_affected_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows whose free memory or used disk change when late records are left out."""
    per_window = windows_with_and_without_late(spark, tables_dir)
    changed = ~F.col("mem_free").eqNullSafe(F.col("mem_free_on_time")) | ~F.col("disk_used").eqNullSafe(
        F.col("disk_used_on_time")
    )
    return per_window.where(changed).select(
        "host", "window_start", "mem_free", "disk_used", "mem_free_on_time", "disk_used_on_time"
    )


# Jobs of this module: functions of (spark, tables_dir).
JOBS = [
    "late_messages",
    "stream_late_row_drops",
    "late_affected_windows",
]
