"""Controller variants and approximate summaries against plain-Python versions."""

import datetime as dt
import math
import os
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

import brute

from tierwatch.plans import monitor, sketches

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def records(odd_dir):
    rows = pq.read_table(os.path.join(odd_dir, "metric_messages.parquet")).to_pylist()
    out = {}
    for r in rows:
        rec = brute.decode_payload(r["value"])
        if rec is not None:
            rec["seq"] = r["offset"] * 65536 + r["partition"]
            out[rec["seq"]] = rec
    return list(out.values())


def snapshots(records, disk_ok=None):
    best = defaultdict(dict)
    for rec in records:
        key = (rec["host"], rec["time_ms"])
        best[key]  # every valid record opens its window
        for name, (plugin, ti) in {"free": ("memory", "free"), "used": ("df", "used")}.items():
            if rec["plugin"] == plugin and rec["type_instance"] == ti:
                if name == "used" and disk_ok is not None and not disk_ok(rec):
                    continue
                if name not in best[key] or best[key][name][0] < rec["seq"]:
                    best[key][name] = (rec["seq"], rec["value"])
    per_host = defaultdict(list)
    for (h, t), slot in best.items():
        per_host[h].append((t, slot.get("free", (0, None))[1], slot.get("used", (0, None))[1]))
    for h in per_host:
        per_host[h].sort()
    return per_host


def signal_set(per_host, kw_for_host):
    out = set()
    for h, windows in per_host.items():
        kw = kw_for_host(h, windows)
        use = kw.pop("windows", windows)
        sig, _, _ = brute.run_host(use, **kw)
        out |= {(h, t, n, e) for t, n, e in sig}
    return out


def spark_set(df):
    return {(r.host, int(r.window_start.replace(tzinfo=UTC).timestamp() * 1000), r.size_bytes, r.evict_bytes)
            for r in df.collect()}


def test_single_mount(spark, odd_dir, records):
    def ramdisk_bytes(rec):
        return rec["plugin_instance"] == "mnt-ramdisk" and rec["type"] == "df_complex"

    expected = signal_set(snapshots(records, ramdisk_bytes), lambda h, w: {})
    assert spark_set(monitor.eviction_signals_single_mount(spark, odd_dir)) == expected


def test_by_inventory(spark, odd_dir, records):
    inv = pq.read_table(os.path.join(odd_dir, "host_inventory.parquet")).to_pylist()
    current = {}
    for r in inv:
        if r["retired_at"] is not None:
            continue
        name = r["host"].strip().lower()
        key = (r["updated_at"], r["asset_id"])
        if name not in current or current[name][0] < key:
            current[name] = (key, r)

    def settings(host, windows):
        rec = current.get(host.strip().lower(), (None, None))[1]
        t, q = brute.T_DEFAULT, brute.Q_DEFAULT
        if rec and rec["total_mem_bytes"] is not None and rec["ramdisk_quota_bytes"] is not None \
                and rec["ramdisk_quota_bytes"] > 0 and rec["ramdisk_quota_bytes"] % brute.B == 0:
            t, q = rec["total_mem_bytes"], rec["ramdisk_quota_bytes"]
        return {"total": t, "quota": q}

    expected = signal_set(snapshots(records), settings)
    assert spark_set(monitor.eviction_signals_by_inventory(spark, odd_dir)) == expected


def test_resume(spark, odd_dir, records):
    cps = pq.read_table(os.path.join(odd_dir, "size_checkpoints.parquet")).to_pylist()
    latest = {}
    for c in cps:
        key = (c["window_start"], c["written_at"], c["checkpoint_id"])
        if c["host"] not in latest or latest[c["host"]][0] < key:
            latest[c["host"]] = (key, c)

    def settings(host, windows):
        if host not in latest:
            return {}
        c = latest[host][1]
        after = int(c["window_start"].replace(tzinfo=UTC).timestamp() * 1000) if c["window_start"].tzinfo is None \
            else int(c["window_start"].timestamp() * 1000)
        return {"start": c["size_bytes"], "windows": [w for w in windows if w[0] > after]}

    expected = signal_set(snapshots(records), settings)
    assert spark_set(monitor.resume_eviction_signals(spark, odd_dir)) == expected


def test_parameter_sweep(spark, odd_dir, records):
    per_host = snapshots(records)
    complete_hosts = {h for h, ws in per_host.items() if any(f not in (None, -1) and u not in (None, -1) for _, f, u in ws)}
    expected = {}
    for g in (0.25, 0.5, 1.0):
        for r in (0.90, 0.95):
            for h in complete_hosts:
                sig, _, final = brute.run_host(per_host[h], gain=g, target=r)
                expected[(float(np.float32(g)), float(np.float32(r)), h)] = (len(sig), sum(e for _, _, e in sig), final)
    got = {(row.gain, row.target, row.host): (row.signals, row.evict_bytes_sum, row.final_size)
           for row in monitor.controller_parameter_sweep(spark, odd_dir).collect()}
    assert got == expected


def test_sizes_as_of(spark, odd_dir, records):
    per_host = snapshots(records)
    times = sorted(t for ws in per_host.values() for t, _, _ in ws)
    t_cut = times[len(times) // 2]
    cut = dt.datetime.fromtimestamp(t_cut / 1000, UTC).replace(tzinfo=None)
    expected = {}
    for h, ws in per_host.items():
        before = [w for w in ws if w[0] <= t_cut]
        if before:
            _, _, final = brute.run_host(before)
            expected[h] = (final, before[-1][0])
    got = {r.host: (r.size_bytes, int(r.last_window.replace(tzinfo=UTC).timestamp() * 1000))
           for r in monitor.sizes_as_of(spark, odd_dir, cut).collect()}
    assert got == expected


def test_approximate_summaries(spark, odd_dir, records):
    per_minute = defaultdict(set)
    per_host = defaultdict(int)
    for rec in records:
        per_minute[rec["time_ms"] // 60000].add(rec["host"])
        per_host[rec["host"]] += 1
    est = {int(r.minute.replace(tzinfo=UTC).timestamp()) // 60: r.hosts_estimate
           for r in sketches.active_hosts_approx(spark, odd_dir).collect()}
    assert set(est) == set(per_minute)
    for m, hosts in per_minute.items():
        assert abs(est[m] - len(hosts)) <= 0.1 * len(hosts)
    total = sum(per_host.values())
    heavy = {r.host: r.share_estimate for r in sketches.heavy_hitter_hosts_approx(spark, odd_dir).collect()}
    for h, n in per_host.items():
        share = n / total
        if share >= 0.05:
            assert h in heavy
        if share < 0.04:
            assert h not in heavy
        if h in heavy:
            assert abs(heavy[h] - share) <= 0.01
    complete = defaultdict(list)
    for h, ws in snapshots(records).items():
        complete[h] = sorted(f for _, f, u in ws if f not in (None, -1) and u not in (None, -1))
    for r in sketches.free_memory_quantiles_approx(spark, odd_dir).collect():
        values = complete[r.host]
        n = len(values)
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
