"""The control-loop reports and the service's recovery, on made-up readings and the smallest tables."""

import datetime as dt
from decimal import Decimal

from tierwatch.plans import control, monitor
from tierwatch.streaming.__main__ import parse


def test_minutes_turn_counters_into_rates(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    readings = [("derive", 0, 1, 100), ("derive", 10, 2, 150), ("derive", 70, 3, 30), ("derive", 80, 4, 50), ("gauge", 5, 5, 7), ("gauge", 5, 6, 9)]
    rows = [("h", "p", "", "t", "", 0, "v", kind, start + dt.timedelta(seconds=at), seq, Decimal(n)) for kind, at, seq, n in readings]
    columns = "host string, plugin string, plugin_instance string, type string, type_instance string, value_index int, dsname string, dstype string"
    values = spark.createDataFrame(rows, f"{columns}, event_time timestamp, seq long, amount decimal(38,12)")
    got = {(r.dstype, r.minute.minute): (r.samples, r.min_value, r.max_value, r.avg_value) for r in control.minutes_of(values).collect()}
    # the counter restarts at second 70; of two gauge readings at one time the later record counts
    assert got == {("derive", 0): (1, 5.0, 5.0, 5.0), ("derive", 1): (1, 2.0, 2.0, 2.0), ("gauge", 0): (1, 9.0, 9.0, 9.0)}


def test_reports_cover_every_signal(spark, small_dir):
    signals = sorted(map(tuple, monitor.eviction_signals(spark, small_dir).collect()))
    both = control.signal_reconciliation(spark, small_dir).where("size_bytes is not null")
    assert signals and sorted(tuple(r)[:4] for r in both.collect()) == signals
    obeyed = control.eviction_compliance(spark, small_dir).collect()
    assert sorted((r.host, r.window_start, r.size_bytes) for r in obeyed) == [s[:3] for s in signals]
    records = [(r.event_time, r.timestamp) for r in monitor.valid_records(monitor.read_metric_messages(spark, small_dir)).select("event_time", "timestamp").collect()]
    for r in control.signal_latency(spark, small_dir).collect():
        assert r.closed_at == min((t for e, t in records if e >= r.window_start + dt.timedelta(seconds=2)), default=None)


def test_other_arguments_are_client_properties():
    args, properties = parse("--topic.in a --topic.out b --work w --bootstrap.servers s:1 --security.protocol SSL".split())
    assert (args.topic_in, args.topic_out) == ("a", "b")
    assert properties == {"bootstrap.servers": "s:1", "security.protocol": "SSL"}
