"""Planning jobs against plain Python, on the given tables and on readings made up for the tests."""

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import combinations

import brute
import numpy as np
import pytest

from tierwatch.operators.forecast import best_levels
from tierwatch.plans import capacity, fleet, monitor, reports

GIB = 1 << 30
COMPLETE = "host string, window_start timestamp, mem_free long, disk_used long"


def _histories(rows):
    out = defaultdict(list)
    for r in rows:
        out[r.host].append((int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()), r.mem_free, r.disk_used))
    return {host: sorted(rows) for host, rows in out.items()}


def _forecast(history):
    best = None
    for a in (1.0, 0.5, 0.2, 0.1):
        for b in (0.0, 0.05, 0.2):
            level, slope, made, errors = None, 0.0, {}, []
            for k, (t, free, _) in enumerate(history):
                if k == 0:
                    level = float(free)
                else:
                    d = t - history[k - 1][0]
                    expected = level + d * slope
                    new = a * free + (1 - a) * expected
                    level, slope = new, b * (new - level) / d + (1 - b) * slope
                if t in made:
                    errors.append(made[t] - free)
                made[t + 60] = level + 60 * slope
            rmse = math.sqrt(sum(e * e for e in errors) / len(errors)) if errors else None
            if best is None or rmse is not None and rmse < best[1]:
                best = (made[history[-1][0] + 60], rmse)
    return history[-1][0], *best


@pytest.fixture(scope="module")
def complete(spark, data_dir):
    return reports.complete_snapshots(spark, f"{data_dir}/sf0.01").persist()


def test_forecasts_equal_a_plain_loop(complete):
    got = {r.host: r for r in capacity.forecasts(complete).collect()}
    histories = _histories(complete.collect())
    assert set(got) == set(histories)
    for host, history in histories.items():
        last, forecast, rmse = _forecast(history)
        row = got[host]
        assert row.last_window.replace(tzinfo=dt.timezone.utc).timestamp() == last
        assert row.forecast == pytest.approx(forecast) and row.rmse == pytest.approx(rmse)
        assert row.pressure_expected == (forecast < brute.set_point())


def _cost(values, bounds, penalty):
    parts = [values[a:b] for a, b in zip([0, *bounds], [*bounds, len(values)])]
    return sum(float(((p - p.mean()) ** 2).sum()) for p in parts) + penalty * len(bounds)


def test_level_shifts_are_the_best_of_all_splits():
    rng = np.random.default_rng(4)
    for _ in range(150):
        values, penalty = rng.integers(0, 4, 9).astype(float), float(rng.choice([0.5, 1.0, 2.0]))
        splits = [list(c) for n in range(9) for c in combinations(range(1, 9), n)]
        least = min(_cost(values, s, penalty) for s in splits)
        want = min((s for s in splits if _cost(values, s, penalty) < least + 1e-9), key=lambda s: (len(s), s))
        assert best_levels(values, penalty) == want


def test_lasting_shifts_are_found(spark):
    start = dt.datetime(2026, 1, 1)
    levels = [(200, 50 * GIB), (150, 52 * GIB), (20, 40 * GIB + 7), (300, 52 * GIB)]
    free = [f + random.Random(k).randrange(GIB // 4) for k, f in enumerate(f for n, f in levels for _ in range(n))]
    rows = [(h, start + dt.timedelta(seconds=3 * k), f + plus, 1) for h, plus in (("a", 0), ("b", 9 * GIB)) for k, f in enumerate(free)]
    rows.append(("short", start, 5, 1))
    found = capacity.level_shifts(spark.createDataFrame(rows, COMPLETE)).collect()
    for host in "ab":
        assert [(r.shift_at - start).seconds // 3 for r in sorted(found) if r.host == host] == [200, 350, 370]
    first = min(r for r in found if r.host == "a")
    assert first.free_before == pytest.approx(sum(free[:200]) / 200) and first.free_after == pytest.approx(sum(free[200:350]) / 150)
    assert len(found) == 6


def _closed_loop(history):
    q, size, smallest, recorded, simulated, signals, evicted = brute.Q_DEFAULT, brute.Q_DEFAULT, brute.Q_DEFAULT, 0, 0, 0, 0
    for _, mem_free, disk_used in history:
        freed = max(0, disk_used - size)
        free, use = mem_free + freed, disk_used - freed
        recorded += brute.controller_step(mem_free)[0]
        pressure, _, k = brute.controller_step(free)
        simulated += pressure
        if abs(free - brute.set_point()) >= GIB:
            new = min(q, max(0, size + k * brute.B))
            if new != size:
                signals, evicted, size = signals + 1, evicted + q - new + (q - use if pressure else 0), new
        smallest = min(smallest, size)
    return len(history), recorded, simulated, signals, evicted, smallest, size


def test_backtest_equals_a_plain_loop(spark, complete):
    rng, start = random.Random(6), dt.datetime(2026, 1, 1)
    rows = [(f"h{h}", start + dt.timedelta(seconds=k), rng.randrange(30 * GIB), rng.randrange(60 * GIB)) for h in range(5) for k in range(200)]
    for frame in (complete, spark.createDataFrame(rows, COMPLETE)):
        got = {r.host: tuple(r)[1:] for r in capacity.backtest(frame).collect()}
        assert got == {host: _closed_loop(history) for host, history in _histories(frame.collect()).items()}
        assert all(r[2] <= r[1] for r in got.values())
    wild = [("x", start, -(1 << 63), (1 << 63) - 1), ("x", start + dt.timedelta(seconds=1), (1 << 63) - 1, -(1 << 63))]
    assert capacity.backtest(spark.createDataFrame(wild, COMPLETE)).count() == 1


def test_quotas_that_fit(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = capacity._ramdisk_snapshots(spark, folder, monitor.RAMDISK_MOUNT).collect()
    inventory = fleet.current_inventory(spark, folder).collect()
    known = {r.host: r for r in inventory}
    got = {r.host: r for r in capacity.quota_rightsizing(spark, folder).collect()}
    assert set(got) == {r.host for r in rows}
    for host, history in _histories(rows).items():
        own = known.get(host.strip().lower())
        quota = own and own.ramdisk_quota_bytes
        usable = bool(own and own.total_mem_bytes and quota and quota > 0 and quota % brute.B == 0)
        total, quota = (own.total_mem_bytes, quota) if usable else (brute.T_DEFAULT, brute.Q_DEFAULT)
        rooms = [free + used - brute.set_point(total) for _, free, used in history]
        fits = [m for m in range(0, total + 1, brute.B) if 100 * sum(m > r for r in rooms) <= len(rooms)]
        assert tuple(got[host])[1:] == (len(rooms), quota, max(fits, default=0))
