"""The streaming monitor.

Plan: topic (Kafka or dump files) -> decode -> one-second event-time
watermark -> windowed snapshot aggregation in append mode (each window
emitted once, when the watermark passes its end) -> acting-window filters
and controller terms -> per-host state: ``transformWithStateInPandas``
keeps one long per host, the stored tier size, in the checkpointed state
store. A micro-batch can close several windows of one host, so they are
sorted by window before the walk. Only that state step leaves the JVM.

Late rows follow Spark's watermark rule: a row whose window has already
been emitted is dropped and counts nowhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tierwatch.config import DEFAULT_SETTINGS, WATERMARK_DELAY, WINDOW, ControllerSettings
from tierwatch.functions.controller import LONG_MAX, LONG_MIN
from tierwatch.operators import controller as ctl
from tierwatch.operators import decode as dec
from tierwatch.operators import snapshots as snap

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

SIGNAL_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("evict_bytes", T.LongType()),
    ]
)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Per-host controller state needs the RocksDB state store provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) != ROCKSDB_PROVIDER:
        spark.conf.set(key, ROCKSDB_PROVIDER)


def snapshot_stream(messages: DataFrame, delay: str = WATERMARK_DELAY, window: str = WINDOW) -> DataFrame:
    """Per-host window snapshots of a stream of Kafka records, emitted once their window closes."""
    records = dec.valid_records(messages).withWatermark("event_time", delay)
    agg = records.groupBy(F.col("host"), F.window("event_time", window).alias("w")).agg(
        *snap.snapshot_aggregates()
    )
    return agg.select("host", F.col("w.start").alias("window_start"), *snap.SNAPSHOT_COLUMNS[2:])


# What the state store keeps per host: the size, and the start of the last window that was judged.
SIZE_STATE = T.StructType([T.StructField("bytes", T.LongType()), T.StructField("window_micros", T.LongType())])


class TierSizeController(StatefulProcessor):
    """Per-host tier size across micro-batches: emits a signal when it changes.

    Eviction amounts saturate at 64 bits, so an extreme disk reading of one host
    can't fail the stream for all.
    """

    def __init__(self, settings: ControllerSettings = DEFAULT_SETTINGS):
        self.settings = settings

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.size = handle.getValueState("size", SIZE_STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        windows = pd.concat(list(rows), ignore_index=True).sort_values("window_start", kind="stable")
        q, b = self.settings.quota_bytes, self.settings.block_bytes
        size = self.size.get()[0] if self.size.exists() else q
        out = []
        for w, k, pressure, disk_used in zip(
            windows["window_start"], windows["k"], windows["pressure"], windows["disk_used"]
        ):
            n = min(q, max(0, size + int(k) * b))
            if n != size:
                size = n
                evict = q - n + (q - int(disk_used) if pressure else 0)
                out.append((key[0], w, n, min(LONG_MAX, max(LONG_MIN, evict))))
        self.size.update((size, int(windows["window_micros"].iloc[-1])))
        yield pd.DataFrame(out, columns=["host", "window_start", "size_bytes", "evict_bytes"])

    def close(self) -> None:
        pass


def signal_stream(
    messages: DataFrame, settings: ControllerSettings = DEFAULT_SETTINGS, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Eviction signals of a stream of Kafka records."""
    acting = ctl.acting_windows(snapshot_stream(messages, delay), settings)
    steps = acting.select("host", "window_start", F.unix_micros("window_start").alias("window_micros"), "k", "pressure", "disk_used")
    return steps.groupBy("host").transformWithStateInPandas(
        statefulProcessor=TierSizeController(settings),
        outputStructType=SIGNAL_SCHEMA,
        outputMode="Append",
        timeMode="None",
    )

