import datetime as dt
import os

from util import kafka_frame, metric_json

from tierwatch.operators import fleet

T0 = dt.datetime(2026, 11, 16, 13, 0, 0)
INV_SCHEMA = ("asset_id long, host string, rack string, role string, total_mem_bytes long, "
              "ramdisk_quota_bytes long, commissioned_at timestamp, retired_at timestamp, updated_at timestamp")


def test_current_inventory_and_settings(spark):
    g = 536870912
    # made-up inventory records: copies, a retired asset, a missing size, a quota off the block
    rows = [
        (1, "Node1.pool ", "r1", "cache", 100 * g, 20 * g, T0, None, T0),
        (1, "Node1.pool ", "r1", "cache", 100 * g, 20 * g, T0, None, T0),  # exported twice
        (2, "node1.pool", "r2", "cache", 200 * g, 30 * g, T0, None, T0 + dt.timedelta(days=1)),
        (3, "node1.pool", "r2", "cache", 200 * g, 40 * g, T0, T0, T0 + dt.timedelta(days=2)),  # retired
        (4, "node2.pool", "r3", "ingest", None, 20 * g, T0, None, T0),
        (5, "node3.pool", "r3", "ingest", 100 * g, 20 * g + 1, T0, None, T0),
    ]
    inv = spark.createDataFrame(rows, INV_SCHEMA)
    cur = {r.host: r.asset_id for r in fleet.current_inventory(inv).collect()}
    assert cur == {"node1.pool": 2, "node2.pool": 4, "node3.pool": 5}
    hosts = spark.createDataFrame([("NODE1.pool",), ("node2.pool",), ("node3.pool",), ("other",)], "host string")
    got = {r.host: (r.total_mem_bytes, r.quota_bytes) for r in fleet.inventory_settings(hosts, inv).collect()}
    assert got == {"NODE1.pool": (200 * g, 30 * g), "node2.pool": (None, None),
                   "node3.pool": (None, None), "other": (None, None)}
    problems = {r.asset_id: r for r in fleet.inventory_validation(inv).collect()}
    assert set(problems) == {1, 4, 5}
    assert problems[1].name_not_clean and problems[4].total_missing and problems[5].quota_not_block


def test_latest_checkpoint(spark):
    # made-up saved sizes, including a retried write of the same window
    rows = [
        (1, "h", T0, 10 * 536870912, T0),
        (2, "h", T0 + dt.timedelta(seconds=5), 11 * 536870912, T0),
        (3, "h", T0 + dt.timedelta(seconds=5), 12 * 536870912, T0 + dt.timedelta(seconds=1)),
        (4, "k", T0, 0, T0),
    ]
    cp = spark.createDataFrame(rows, "checkpoint_id long, host string, window_start timestamp, size_bytes long, written_at timestamp")
    got = {r.host: r.checkpoint_id for r in fleet.checkpoint_per_host(cp).collect()}
    assert got == {"h": 3, "k": 4}


def test_batch_monitor_outputs_and_resume(spark, tmp_path):
    import pyarrow.parquet as pq

    from tierwatch.plans import monitor

    def pair(sec, free, used):
        return [
            metric_json(host="h", value=free, time=1794834000 + sec + 0.1),
            metric_json(host="h", plugin="df", plugin_instance="mnt-ramdisk", type_="df_complex",
                        type_instance="used", value=used, time=1794834000 + sec + 0.2),
        ]

    payloads = [p for s in range(8) for p in pair(s, 0, 10737418240)] + ["junk"]
    msgs = kafka_frame(spark, payloads)
    out = {k: str(tmp_path / k) for k in ("signals", "rejects", "lines", "checkpoints")}
    monitor.run_eviction_signals(spark, msgs, out["signals"], out["rejects"], lines_path=out["lines"],
                                 checkpoints_path=out["checkpoints"])
    signals = spark.read.parquet(out["signals"]).orderBy("window_start").collect()
    lines = pq.read_table(out["lines"]).to_pylist()
    assert [r["value"] for r in lines] == [f"h\t{r.evict_bytes}" for r in signals]
    assert all(r["key"] is None for r in lines)
    assert spark.read.parquet(out["rejects"]).count() == 1
    saved = spark.read.parquet(out["checkpoints"]).collect()
    assert [(r.host, r.size_bytes) for r in saved] == [("h", signals[-1].size_bytes)]
    # a rerun from the saved sizes starts where the first run ended: no new signals
    more = str(tmp_path / "signals2")
    monitor.run_eviction_signals(spark, msgs, more, str(tmp_path / "rejects2"), lines_path=str(tmp_path / "lines2"),
                                 checkpoints=spark.read.parquet(out["checkpoints"]))
    assert spark.read.parquet(more).count() == 0
