import datetime as dt
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import brute

from tierwatch.plans import lateness, reports, topic


@pytest.fixture(scope="module")
def odd_records(odd_dir):
    t = pq.read_table(os.path.join(odd_dir, "metric_messages.parquet")).to_pylist()
    distinct = {}
    for r in t:
        distinct[(r["topic"], r["partition"], r["offset"])] = r
    return t, distinct


def test_offset_gaps(spark, odd_dir, odd_records):
    _, distinct = odd_records
    per = defaultdict(set)
    for (_, p, o) in distinct:
        per[p].add(o)
    expected = set()
    for p, offs in per.items():
        s = sorted(offs)
        for a, b in zip(s, s[1:]):
            if b - a > 1:
                expected.add((p, a + 1, b - 1, b - a - 1))
    got = {tuple(r) for r in topic.offset_gaps(spark, odd_dir).collect()}
    assert got == expected


def test_duplicate_messages(spark, odd_dir, odd_records):
    _, distinct = odd_records
    by_value = defaultdict(list)
    for (_, p, o), r in distinct.items():
        if r["value"]:
            by_value[r["value"]].append(o * 65536 + p)
    expected = {(v.decode("utf-8", "replace"), len(s), min(s), max(s)) for v, s in by_value.items() if len(s) > 1}
    got = {tuple(r) for r in topic.duplicate_messages(spark, odd_dir).collect()}
    assert got == expected


def test_sequence_check(spark, odd_dir, odd_records):
    _, distinct = odd_records
    ns = []
    for r in distinct.values():
        v = r["value"]
        if v is not None:
            m = re.fullmatch(rb"Element - (0|[1-9][0-9]*)", v)
            if m:
                ns.append(int(m.group(1)))
    row = topic.sequence_check(spark, odd_dir).first()
    assert row.records == len(ns) and row.distinct_n == len(set(ns))
    if ns:
        assert (row.min_n, row.max_n) == (min(ns), max(ns))
        assert row.missing == max(ns) - min(ns) + 1 - len(set(ns))


def test_late_messages(spark, odd_dir, odd_records):
    _, distinct = odd_records
    order = sorted(distinct.values(), key=lambda r: (r["timestamp"], r["offset"] * 65536 + r["partition"]))
    best, expected = None, {}
    for r in order:
        rec = brute.decode_payload(r["value"])
        if rec is None:
            continue
        seq = r["offset"] * 65536 + r["partition"]
        if best is not None and best >= rec["time_ms"] + 2000:
            expected[seq] = best - rec["time_ms"]
        best = rec["time_ms"] if best is None else max(best, rec["time_ms"])
    got = {r.seq: r.lateness_ms for r in lateness.late_messages(spark, odd_dir).collect()}
    assert got == expected


def test_host_snapshots(spark, odd_dir, odd_records):
    rows, _ = odd_records
    metrics = {"mem_free": ("memory", "free"), "mem_cached": ("memory", "cached"),
               "disk_free": ("df", "free"), "disk_used": ("df", "used")}
    best = {}
    for r in rows:
        rec = brute.decode_payload(r["value"])
        if rec is None:
            continue
        seq = r["offset"] * 65536 + r["partition"]
        key = (rec["host"], rec["time_ms"])
        slot = best.setdefault(key, {})
        for name, (plugin, ti) in metrics.items():
            if rec["plugin"] == plugin and rec["type_instance"] == ti:
                if name not in slot or slot[name][0] < seq:
                    slot[name] = (seq, rec["value"])
    expected = {
        (h, t): tuple(slot.get(m, (None, None))[1] for m in metrics) for (h, t), slot in best.items()
    }
    got = {
        (r.host, int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)):
        (r.mem_free, r.mem_cached, r.disk_free, r.disk_used)
        for r in reports.host_snapshots(spark, odd_dir).collect()
    }
    assert got == expected


def test_funnel_laws(spark, odd_dir):
    f = reports.monitor_funnel(spark, odd_dir).first()
    assert f.windows >= f.complete >= f.outside_deadband >= f.signals
    assert f.at_zero + f.at_quota <= f.signals


def test_offset_gaps_across_task_boundaries(spark, tmp_path):
    from util import kafka_frame

    # two partitions, offsets with gaps everywhere, including between the first and last offsets
    present = {0: [0, 1, 2, 5, 6, 9, 20, 21, 40], 1: [3, 4, 8, 100]}
    frames = [kafka_frame(spark, ["x"] * len(offs), partition=p, offsets=offs) for p, offs in present.items()]
    table = frames[0].unionByName(frames[1])
    table.unionByName(table).write.parquet(str(tmp_path / "metric_messages.parquet"))
    expected = set()
    for p, offs in present.items():
        for a, b in zip(offs, offs[1:]):
            if b - a > 1:
                expected.add((p, a + 1, b - 1, b - a - 1))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "6")
    try:
        got = {tuple(r) for r in topic.offset_gaps(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == expected


@pytest.mark.parametrize("name", ["topic_source", "sequence_check"])
def test_payloads_are_not_sorted_before_copies_meet(spark, odd_dir, capsys, name):
    getattr(topic, name)(spark, odd_dir).explain()
    above, _, below = capsys.readouterr().out.rpartition("Exchange hashpartitioning(topic")
    assert above and "FileScan" in below and "Sort" not in below and "Aggregate" not in below
