"""Extreme readings, session time zones and task layouts must not change or stop a job. All rows are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierwatch.functions.controller import controller_terms
from tierwatch.config import DEFAULT_SETTINGS
from tierwatch.operators.decode import decode_metrics
from tierwatch.operators.snapshots import host_snapshots
from tierwatch.plans import lateness
from tierwatch.plans.monitor import controller_trace, signals_from_trace
from tierwatch.plans.topic import gaps_between
from util import kafka_frame, metric_json

GB = 1 << 30


def _messages(spark, extra=()):
    payloads = []
    for second, free in enumerate((2 * GB, 30 * GB, 1 * GB, 50 * GB)):
        for host, value in [("good", free), *((f"odd{i}", v) for i, v in enumerate(extra))]:
            at = 1704067200.5 + second
            payloads.append(metric_json(host=host, value=value, time=at))
            payloads.append(metric_json(host=host, plugin="df", plugin_instance="mnt-ramdisk", type_="df_complex", type_instance="used", value=GB, time=at))
    return kafka_frame(spark, payloads)


def _signals(spark, messages, **kw):
    trace = controller_trace(host_snapshots(decode_metrics(messages)), **kw)
    return sorted(map(tuple, signals_from_trace(trace).where("host = 'good'").collect()))


def test_extreme_readings_leave_other_hosts_alone(spark):
    alone = _signals(spark, _messages(spark))
    assert alone
    beside = _messages(spark, (10**15, 2**62, -(2**63), 2**63 - 1))
    assert _signals(spark, beside) == alone
    assert _signals(spark, beside, chunk_seconds=2) == alone


def test_terms_of_a_zero_total_are_defined(spark):
    row = spark.createDataFrame([(5 * GB, 0)], "free long, total long")
    terms = controller_terms(F.col("free"), DEFAULT_SETTINGS, F.col("total"))
    got = row.select(*[c.alias(n) for n, c in terms.items()]).first()
    assert got.util == -np.inf and got.delta == 2**63 - 1 and got.k < 0


@pytest.mark.parametrize("tasks", [1, 7])
def test_gaps_do_not_depend_on_tasks(spark, tasks):
    missing = {3, 4, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 20, 21, 39}
    rows = [(0, o) for o in range(50) if o not in missing] + [(1, 5), (1, 5), (1, 7)]
    got = gaps_between(spark.createDataFrame(rows, "partition int, offset long").repartition(tasks), range_size=8).coalesce(1)
    assert sorted(map(tuple, got.collect())) == [(0, 3, 4, 2), (0, 9, 21, 13), (0, 39, 39, 1), (1, 6, 6, 1)]


def test_late_records_survive_merged_and_added_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        times = [1704067200 + t for t in (0, 5, 1, 6, 9, 2, 9, 12, 3, 20)]
        seen = lateness.arrival_order_max(spark, kafka_frame(spark, [metric_json(time=float(t)) for t in times]))
        want = [None, *np.maximum.accumulate(times)[:-1].tolist()]
        for frame in (seen.coalesce(1), seen.limit(0).union(seen), seen):
            got = [r.max_seen_ms for r in frame.orderBy("seq").collect()]
            assert [g and g // 1000 for g in got] == want
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
