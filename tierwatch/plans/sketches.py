"""Approximate summaries, cheap enough for the whole topic.

Each is one aggregation with a mergeable sketch (HyperLogLog++ for distinct
counts, Greenwald-Khanna summaries for quantiles), so tasks combine partial
sketches and only small states cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwatch.operators import decode as dec
from tierwatch.operators import snapshots as snap
from tierwatch.plans.monitor import topic_snapshots
from tierwatch.sources.storage import materialize
from tierwatch.sources.topic import read_metric_messages

# Relative standard deviation of the distinct-host sketch (1%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000
# Heavy hitters: report hosts whose share of records reaches this threshold.
HEAVY_SHARE = 0.045


def active_hosts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting hosts per UTC minute.

    Repeated records cannot change a distinct count, so no deduplication.
    """
    records = dec.valid_records(read_metric_messages(spark, tables_dir))
    return records.groupBy(F.date_trunc("minute", "event_time").alias("minute")).agg(
        F.approx_count_distinct("host", DISTINCT_RSD).cast("double").alias("hosts_estimate")
    )


def free_memory_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of free memory per host."""
    complete = snap.complete_snapshots(topic_snapshots(spark, tables_dir))
    q = F.percentile_approx("mem_free", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    per_host = complete.groupBy("host").agg(q.alias("q"))
    return per_host.select(
        "host",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p95"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def heavy_hitter_hosts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts sending an outsized share of the topic's valid records.

    Copies of a record must count once. A distinct-count sketch of ``seq``
    per host does that in one pass: only one small sketch per host and task
    is shuffled, never the records. The total is that of the estimates.
    """
    records = dec.valid_records(read_metric_messages(spark, tables_dir))
    counts = materialize(records.groupBy("host").agg(F.approx_count_distinct("seq", DISTINCT_RSD).alias("n")))
    total = counts.select(F.sum("n")).scalar()
    share = F.col("n") / total
    return counts.where(share >= F.lit(HEAVY_SHARE)).select("host", share.cast("double").alias("share_estimate"))


# Jobs of this module: functions of (spark, tables_dir).
JOBS = [
    "active_hosts_approx",
    "free_memory_quantiles_approx",
    "heavy_hitter_hosts_approx",
]
