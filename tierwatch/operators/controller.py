"""The tier-size controller over acting windows.

Everything but the stored size is stateless and native: the block step
``k`` of a window depends on its free memory only. The size itself is a
clamped running sum, ``s' = min(Q, max(0, s + k * B))``, whose clamp feeds
back into the state, so no built-in window function computes it. It runs
as one ordered scan per host: windows are hash-partitioned by host, sorted
by (host, window_start) with Spark's external sort, and streamed through
``mapInArrow``, which carries the current host and size across Arrow
batches. Memory stays bounded however long a host's history is, and hosts
spread over all tasks. Snapshots hold at most one row per host and second,
so even a host name shared by many machines (and a third of all records)
yields no more rows here than any other host over the same span.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwatch.config import DEFAULT_SETTINGS, ControllerSettings
from tierwatch.functions.controller import controller_terms, eviction_bytes, set_point_col
from tierwatch.operators.snapshots import complete_snapshots, outside_deadband


def with_host_settings(
    snapshots: DataFrame,
    settings: ControllerSettings = DEFAULT_SETTINGS,
    host_settings: DataFrame | None = None,
) -> DataFrame:
    """Attach ``total_mem_bytes``, ``quota_bytes`` and ``set_point`` to every row.

    ``host_settings`` (host, total_mem_bytes, quota_bytes) overrides the
    defaults per host; rows it lacks, and null values, fall back to them. The
    join is an ordinary equi-join: Spark broadcasts the settings only when
    their measured size is under the broadcast threshold.
    """
    if host_settings is None:
        return snapshots.select(
            "*",
            F.lit(settings.total_mem_bytes).cast("long").alias("total_mem_bytes"),
            F.lit(settings.quota_bytes).cast("long").alias("quota_bytes"),
            F.lit(settings.set_point).cast("long").alias("set_point"),
        )
    hs = host_settings.select(
        "host",
        F.col("total_mem_bytes").alias("_total"),
        F.col("quota_bytes").alias("_quota"),
    )
    joined = snapshots.join(hs, "host", "left")
    total = F.coalesce(F.col("_total"), F.lit(settings.total_mem_bytes)).cast("long")
    return joined.select(
        *snapshots.columns,
        total.alias("total_mem_bytes"),
        F.coalesce(F.col("_quota"), F.lit(settings.quota_bytes)).cast("long").alias("quota_bytes"),
        set_point_col(total, settings.target).alias("set_point"),
    )


def acting_windows(
    snapshots: DataFrame,
    settings: ControllerSettings = DEFAULT_SETTINGS,
    host_settings: DataFrame | None = None,
) -> DataFrame:
    """Complete snapshots outside the deadband, with the controller's stateless terms.

    Adds total_mem_bytes, quota_bytes, set_point, used_f, util, pressure,
    delta and k.
    """
    withs = with_host_settings(complete_snapshots(snapshots), settings, host_settings)
    acting = withs.where(outside_deadband(F.col("mem_free"), settings, F.col("set_point")))
    terms = controller_terms(F.col("mem_free"), settings, F.col("total_mem_bytes"))
    return acting.select("*", *[c.alias(name) for name, c in terms.items()])


def _clamped_walk(block_bytes: int, keys: list[str]):
    """Arrow batch function: per key, in order, size_before and size_after."""

    def walk(batches):
        current, size = None, 0
        for batch in batches:
            key_cols = [batch.column(k).to_pylist() for k in keys]
            steps = batch.column("k").to_pylist()
            quotas = batch.column("quota_bytes").to_pylist()
            starts = batch.column("start_size").to_pylist()
            n = len(steps)
            before = np.empty(n, dtype=np.int64)
            after = np.empty(n, dtype=np.int64)
            for i in range(n):
                key = tuple(col[i] for col in key_cols)
                if key != current:
                    current, size = key, starts[i]
                before[i] = size
                quota = quotas[i]
                size = min(quota, max(0, size + steps[i] * block_bytes))
                after[i] = size
            yield batch.append_column("size_before", pa.array(before)).append_column(
                "size_after", pa.array(after)
            )

    return walk


def run_controller(
    acting: DataFrame,
    settings: ControllerSettings = DEFAULT_SETTINGS,
    start_size: str | None = None,
    keys: list[str] | None = None,
) -> DataFrame:
    """Walk each host's acting windows in order; adds size_before, size_after, changed.

    The stored size starts at the host's quota, or at the column named by
    ``start_size`` (for a restart from saved sizes). ``keys`` names the
    columns that identify one controller (default: the host).
    """
    keys = keys or ["host"]
    start = F.col(start_size) if start_size else F.col("quota_bytes")
    prepared = acting.withColumn("start_size", start.cast("long"))
    schema = T.StructType(
        prepared.schema.fields
        + [T.StructField("size_before", T.LongType()), T.StructField("size_after", T.LongType())]
    )
    walked = (
        prepared.repartition(*keys)
        .sortWithinPartitions(*keys, "window_start")
        .mapInArrow(_clamped_walk(settings.block_bytes, keys), schema)
    )
    return walked.drop("start_size").withColumn(
        "changed", F.col("size_after") != F.col("size_before")
    )


# Unbounded ends of a composed clamp, far outside any tier size.
_NO_LOWER, _NO_UPPER = -(2**62), 2**62
# A step beyond any tier size; sums of a day of them still fit 64 bits.
_LARGEST_STEP = 2**44


def _compose_steps(steps, block_bytes: int):
    """Fold ordered (k, quota) steps into one map x -> min(hi, max(lo, x + shift)).

    A window's step is x -> min(Q, max(0, x + k * B)); such maps compose
    into a map of the same form, so a chunk of windows reduces to three
    numbers whatever its length.
    """

    def step(acc, s):
        d = F.greatest(F.lit(-_LARGEST_STEP), F.least(F.lit(_LARGEST_STEP), s["k"].cast("long") * F.lit(block_bytes)))
        q = s["quota_bytes"]
        return F.struct(
            (acc["shift"] + d).alias("shift"),
            F.least(q, F.greatest(F.lit(0).cast("long"), acc["lo"] + d)).alias("lo"),
            F.least(q, F.greatest(F.lit(0).cast("long"), acc["hi"] + d)).alias("hi"),
        )

    start = F.struct(
        F.lit(0).cast("long").alias("shift"),
        F.lit(_NO_LOWER).cast("long").alias("lo"),
        F.lit(_NO_UPPER).cast("long").alias("hi"),
    )
    return F.aggregate(steps, start, step)


def _entry_walk(keys: list[str]):
    """Arrow batch function over chunk summaries in order: the size entering each chunk."""

    def walk(batches):
        current, size = None, 0
        for batch in batches:
            key_cols = [batch.column(k).to_pylist() for k in keys]
            starts = batch.column("start_size").to_pylist()
            shifts = batch.column("shift").to_pylist()
            los = batch.column("lo").to_pylist()
            his = batch.column("hi").to_pylist()
            entry = np.empty(len(starts), dtype=np.int64)
            for i in range(len(starts)):
                key = tuple(col[i] for col in key_cols)
                if key != current:
                    current, size = key, starts[i]
                entry[i] = size
                size = min(his[i], max(los[i], size + shifts[i]))
            yield batch.append_column("entry_size", pa.array(entry))

    return walk


def run_controller_chunked(
    acting: DataFrame,
    settings: ControllerSettings = DEFAULT_SETTINGS,
    start_size: str | None = None,
    keys: list[str] | None = None,
    chunk_seconds: int = 3600,
) -> DataFrame:
    """``run_controller`` for very long histories: one host's windows walk in parallel.

    1. Windows are cut into chunks of ``chunk_seconds`` per host; each chunk
       (at most one window per second, so bounded) folds into one composed
       clamp map with a native higher-order ``aggregate``.
    2. Each host walks only its chunk summaries, in order, to find the size
       entering every chunk.
    3. Every (host, chunk) walks its own windows from that size, in parallel.

    The result equals ``run_controller``'s row for row.
    """
    keys = keys or ["host"]
    start = F.col(start_size) if start_size else F.col("quota_bytes")
    chunk = F.floor(F.unix_seconds("window_start") / F.lit(chunk_seconds)).cast("long")
    prepared = acting.withColumn("start_size", start.cast("long")).withColumn("_chunk", chunk)
    summaries = prepared.groupBy(*keys, "_chunk").agg(
        F.first("start_size").alias("start_size"),
        _compose_steps(
            F.transform(
                F.array_sort(F.collect_list(F.struct("window_start", "k", "quota_bytes"))),
                lambda x: F.struct(x["k"].alias("k"), x["quota_bytes"].alias("quota_bytes")),
            ),
            settings.block_bytes,
        ).alias("f"),
    ).select(*keys, "_chunk", "start_size", "f.shift", "f.lo", "f.hi")
    entry_schema = T.StructType(summaries.schema.fields + [T.StructField("entry_size", T.LongType())])
    entries = (
        summaries.repartition(*keys)
        .sortWithinPartitions(*keys, "_chunk")
        .mapInArrow(_entry_walk(keys), entry_schema)
        .select(*keys, "_chunk", "entry_size")
    )
    within = prepared.drop("start_size").join(entries, [*keys, "_chunk"])
    walked = run_controller(within, settings, start_size="entry_size", keys=[*keys, "_chunk"])
    return walked.drop("_chunk", "entry_size")


def signals_of(trace: DataFrame, keys: list[str] | None = None, extra: list[str] = ()) -> DataFrame:
    """Eviction signals: the trace rows where the size changed, with bytes to evict."""
    keys = keys or ["host"]
    return trace.where(F.col("changed")).select(
        *keys,
        "window_start",
        F.col("size_after").alias("size_bytes"),
        eviction_bytes(
            F.col("size_after"), F.col("pressure"), F.col("disk_used"), F.col("quota_bytes")
        ).alias("evict_bytes"),
        *extra,
    )
