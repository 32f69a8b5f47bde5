import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from util import kafka_frame, metric_json

from tierwatch.operators import decode as dec
from tierwatch.functions.decode import METRIC_COLUMNS
from tierwatch.plans import topic as topic_jobs

FULL = metric_json()
BODY = FULL[1:-1]

# Made-up payloads covering valid, odd and malformed collectd messages.
CASES = [
    FULL,
    FULL.replace("[2147483648]", "[9007199254740993,2]"),
    FULL.replace("[2147483648]", "[12.9]"),
    FULL.replace("[2147483648]", "[1.5e3]"),
    FULL.replace("[2147483648]", "[-0.5]"),
    FULL.replace("[2147483648]", "[99999999999999999999999]"),
    FULL.replace("[2147483648]", '["12"]'),
    FULL.replace("[2147483648]", "[null]"),
    FULL.replace("[2147483648]", "[]"),
    "[" + BODY + "," + BODY.replace("free", "cached") + "]",
    FULL.replace('"interval"', '"extra": {"a": [1, 2]}, "interval"'),
    BODY,
    FULL[:-1],
    FULL[:-30],
    BODY + "," + BODY + "]",
    FULL + " junk",
    FULL.replace("1704067200.9", '"1704067200.9"'),
    FULL.replace('"node0"', "7"),
    FULL.replace('"host": "node0", ', ""),
    FULL.replace("1704067200.9", "1704067200.123456"),
    "junk",
    "Element - 3",
    "",
    "[]",
    "[5]",
    None,
    b"\xff\xfe[1]",
    "  " + FULL + "\n",
]


def test_cases_match_brute_force(spark):
    msgs = kafka_frame(spark, CASES)
    got = {r.offset: r for r in dec.decode_records(msgs).collect()}
    for i, payload in enumerate(CASES):
        raw = payload.encode("utf-8") if isinstance(payload, str) else payload
        expected = brute.decode_payload(raw)
        row = got[i]
        if expected is None:
            assert row.reason is not None, payload
        else:
            assert row.reason is None, (payload, row.reason)
            for k, v in expected.items():
                assert getattr(row, k) == v, (payload, k)


def test_value_truncation_and_exactness(spark):
    msgs = kafka_frame(spark, CASES[:5])
    vals = [r.value for r in dec.decode_metrics(msgs).orderBy("seq").collect()]
    assert vals == [2147483648, 9007199254740993, 12, 1500, 0]


def test_exponent_notation_is_exact(spark):
    numbers = ["9007199254740993e0", "-90071992547409939E-1", "9.223372036854775807e18", "9.3e18", "1e400", "1.5e-3"]
    bodies = [BODY.replace("2147483648", f"{n}, 2.5, {n}") for n in numbers]
    rows = dec.decode_all_objects(kafka_frame(spark, [f"[{b}]" for b in bodies] + [bodies[0], f"[{BODY},{bodies[0]}]"])).orderBy("seq", "pos")
    exact = 9007199254740993
    assert [r.value for r in rows.collect()] == [exact, -exact, 2**63 - 1, 0, exact, 2147483648, exact]
    at = FULL.replace("1704067200.9", "1.704067200326e9")
    row = dec.decode_records(kafka_frame(spark, [at]), with_exact_time=True).first()
    assert (row.time_ms, row.time_exact_ms) == (1704067200000, 1704067200326)


def test_time_is_truncated_to_whole_seconds(spark):
    row = dec.decode_metrics(kafka_frame(spark, [FULL])).first()
    assert row.time_ms == 1704067200000
    assert row.event_time.timestamp() == 1704067200


def test_odd_table_matches_brute_force(spark, odd_dir):
    path = os.path.join(odd_dir, "metric_messages.parquet")
    table = pq.read_table(path).to_pydict()
    expected = brute.decode_table(zip(table["partition"], table["offset"], table["value"]))
    msgs = spark.read.parquet(path)
    got = {r.seq: r.asDict() for r in dec.decode_metrics(msgs).collect()}
    assert set(got) == set(expected)
    for seq, rec in expected.items():
        for k, v in rec.items():
            assert got[seq][k] == v


def test_quarantine_partitions_the_records(spark, odd_dir):
    msgs = spark.read.parquet(os.path.join(odd_dir, "metric_messages.parquet"))
    good = dec.decode_metrics(msgs).select("seq")
    bad = dec.quarantine_invalid(msgs).select("seq")
    distinct = msgs.dropDuplicates(["topic", "partition", "offset"]).count()
    assert good.count() + bad.count() == distinct
    assert good.join(bad, "seq").count() == 0
    assert bad.count() > 0


def test_validate_fails_on_invalid_and_passes_valid(spark):
    bad = kafka_frame(spark, [FULL, "junk"])
    with pytest.raises(Exception, match="Invalid record:junk"):
        dec.require_valid(bad).collect()
    good = kafka_frame(spark, [FULL, FULL])
    assert dec.require_valid(good).count() == 2


def test_repeated_dumps_count_once(spark):
    a = kafka_frame(spark, [FULL, FULL], start_offset=10)
    both = a.unionByName(a)
    assert dec.decode_metrics(both).count() == 2


def test_all_objects(spark):
    two = "[" + BODY + "," + BODY.replace("free", "cached").replace("2147483648", '"x"') + "," + BODY.replace("free", "used") + "]"
    rows = dec.decode_all_objects(kafka_frame(spark, [two, BODY, "junk"])).orderBy("seq", "pos").collect()
    assert [(r.seq // 65536, r.pos, r.type_instance) for r in rows] == [(0, 0, "free"), (0, 2, "used"), (1, 0, "free")]


def test_export_line(spark):
    line = topic_jobs.export_line([F.col(c) for c in topic_jobs.EXPORT_COLUMNS])
    df = dec.decode_metrics(kafka_frame(spark, [FULL.replace("1704067200.9", "1704067200")])).select(line.alias("l"))
    assert df.first().l == "2147483648,gauge,value,1704067200000,1.0,node0,memory,,memory,free,"


def test_metric_columns_order(spark):
    assert dec.decode_metrics(kafka_frame(spark, [FULL])).columns == METRIC_COLUMNS


def test_all_objects_match_brute_force(spark, odd_dir):
    path = os.path.join(odd_dir, "metric_messages.parquet")
    table = pq.read_table(path).to_pydict()
    expected = {}
    for p, o, v in zip(table["partition"], table["offset"], table["value"]):
        doc = brute.parse_payload(v)
        if doc is None:
            continue
        for i, element in enumerate(doc if isinstance(doc, list) else [doc]):
            rec = brute.decode_object(element)
            if rec is not None:
                expected[(o * 65536 + p, i)] = (rec["value"], rec["host"], rec["type_instance"], rec["time_ms"])
    got = {
        (r.seq, r.pos): (r.value, r.host, r.type_instance, r.time_ms)
        for r in dec.decode_all_objects(spark.read.parquet(path)).collect()
    }
    assert got == expected


def test_export_prints_interval_as_java_double(spark):
    line = topic_jobs.export_line([F.col(c) for c in topic_jobs.EXPORT_COLUMNS])
    payloads = [metric_json(interval=v, time=1704067200) for v in (10.0, 0.5, 0.0001)]
    got = [r.l.split(",")[4] for r in dec.decode_metrics(kafka_frame(spark, payloads)).orderBy("seq").select("seq", line.alias("l")).collect()]
    assert got == ["10.0", "0.5", "1.0E-4"]
