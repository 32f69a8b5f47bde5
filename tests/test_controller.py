import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute

from tierwatch.config import DEFAULT_SETTINGS, ControllerSettings
from tierwatch.functions.controller import controller_terms
from tierwatch.operators.controller import signals_of
from tierwatch.plans.monitor import controller_trace

B = 536870912
T0 = dt.datetime(2024, 1, 1)
SNAP_SCHEMA = "host string, window_start timestamp, mem_free long, mem_cached long, disk_free long, disk_used long"


def snapshots(spark, rows):
    """rows: (host, second, mem_free, disk_used)."""
    data = [(h, T0 + dt.timedelta(seconds=s), f, None, None, u) for h, s, f, u in rows]
    return spark.createDataFrame(data, SNAP_SCHEMA)


def run(spark, rows, **kw):
    trace = controller_trace(snapshots(spark, rows), **kw)
    sig = signals_of(trace).orderBy("host", "window_start").collect()
    return [(r.host, int((r.window_start - T0).total_seconds()), r.size_bytes, r.evict_bytes) for r in sig]


def test_set_point():
    assert DEFAULT_SETTINGS.set_point == 6759987712


def test_single_steps(spark):
    cases = {
        0: (3557888256, -6),
        2147483648: (2389072640, -4),
        5686245888: (541363712, -1),
        7833729536: (-532379296, 1),
        34359738368: (-10834492416, 21),
        68719476736: (-16035076096, 30),
        135199723520: (0, 1),
        171798691840: (23513931776, -43),
    }
    df = spark.createDataFrame([(f,) for f in cases], "mem_free long")
    terms = controller_terms(F.col("mem_free"), DEFAULT_SETTINGS)
    got = {r.mem_free: (r.delta, r.k) for r in df.select("mem_free", terms["delta"].alias("delta"), terms["k"].alias("k")).collect()}
    assert got == cases


def test_float32_sensitive_inputs(spark):
    df = spark.createDataFrame([(30460829628,), (87187271899,)], "mem_free long")
    k = controller_terms(F.col("mem_free"), DEFAULT_SETTINGS)["k"]
    got = dict(df.select("mem_free", k.alias("k")).collect())
    assert got == {30460829628: 18, 87187271899: 29}
    for free, want in got.items():
        assert brute.controller_step(free)[2] == want


def test_one_host_sequence(spark):
    rows = [
        ("h", 0, 34359738368, 10737418240),
        ("h", 1, 2147483648, 53687091200),
        ("h", 2, 2147483648, 53687091200),
        ("h", 3, 6442450944, 53687091200),
        ("h", 4, 2147483648, None),
        ("h", 5, 5686245888, 51539607552),
        ("h", 6, 5686245889, 51539607552),
        ("h", 7, 7833729536, 51539607552),
        ("h", 8, -1, 51539607552),
        ("h", 9, 0, 64424509440),
        ("h", 10, 68719476736, 42949672960),
        ("h", 11, 68719476736, 42949672960),
        ("h", 12, 171798691840, 42949672960),
    ]
    assert run(spark, rows) == [
        ("h", 1, 116 * B, 12884901888),
        ("h", 2, 112 * B, 15032385536),
        ("h", 5, 111 * B, 17716740096),
        ("h", 7, 112 * B, 4294967296),
        ("h", 9, 106 * B, 7516192768),
        ("h", 10, 120 * B, 0),
        ("h", 12, 77 * B, 23085449216),
    ]


def test_lower_clamp(spark):
    rows = [("h", s, 0, 0) for s in range(21)]
    got = run(spark, rows)
    assert len(got) == 20
    assert got[0][2:] == (114 * B, 67645734912)
    assert got[-1][2:] == (0, 128849018880)


def test_hosts_are_independent(spark):
    a = [("a", s, 0, 0) for s in range(5)]
    b = [("b", s, 68719476736, 0) for s in range(5)]
    assert run(spark, a + b) == run(spark, a) + run(spark, b)


def test_trace_laws(spark, small_dir):
    from tierwatch.plans import monitor

    trace = monitor.storage_size_trace(spark, small_dir)
    bad = trace.where(
        (F.col("size_after") % B != 0) | (F.col("size_after") < 0) | (F.col("size_after") > DEFAULT_SETTINGS.quota_bytes)
    )
    assert bad.count() == 0
    changed = trace.where("changed").select("host", "window_start", F.col("size_after").alias("size_bytes"))
    signals = monitor.eviction_signals(spark, small_dir).select("host", "window_start", "size_bytes")
    assert changed.exceptAll(signals).count() == 0 and signals.exceptAll(changed).count() == 0


def test_start_sizes_resume(spark):
    rows = [("h", s, 0, 0) for s in range(4)]
    starts = spark.createDataFrame([("h", 2 * B, T0 + dt.timedelta(seconds=1))], "host string, start_size long, after timestamp")
    got = run(spark, rows, start_sizes=starts)
    # windows 2 and 3 count, from 2 blocks: -6 each, clamped at 0 after the first
    assert [g[1:3] for g in got] == [(2, 0)]


def test_custom_settings_validate():
    try:
        ControllerSettings(quota_bytes=B + 1)
    except ValueError:
        return
    raise AssertionError("a quota off the block size must be rejected")


frees = st.sampled_from([-1, 0, 2147483648, 5686245888, 6759987712, 7833729536, 34359738368,
                         68719476736, 171798691840, 30460829628, 87187271899]) | st.integers(0, 140_000_000_000)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 40), frees,
                          st.one_of(st.none(), st.integers(0, 70_000_000_000))), min_size=1, max_size=60))
def test_matches_plain_controller(spark, rows):
    seen, uniq = set(), []
    for h, s, f, u in rows:
        if (h, s) not in seen:
            seen.add((h, s))
            uniq.append((h, s, f, u))
    expected = []
    for h in sorted({r[0] for r in uniq}):
        windows = sorted((s, f, u) for hh, s, f, u in uniq if hh == h)
        signals, _, _ = brute.run_host(windows)
        expected += [(h, s, n, e) for s, n, e in signals]
    assert run(spark, uniq) == expected


def test_block_quantize_and_k_agree(spark):
    from tierwatch.functions.controller import block_quantize

    sizes = [(120 * B, d) for d in (3557888256, 2389072640, 541363712, -532379296, 0, -10834492416, 23513931776)]
    df = spark.createDataFrame(sizes, "s long, delta long")
    from tierwatch.functions.controller import block_step

    rows = df.select((block_quantize(F.col("s") - F.col("delta"), B)).alias("n"),
                     (F.col("s") + block_step(F.col("delta"), B).cast("long") * B).alias("m")).collect()
    assert all(r.n == r.m for r in rows)


def test_chunked_walk_equals_single_walk(spark, small_dir):
    from tierwatch.operators.controller import acting_windows, run_controller, run_controller_chunked
    from tierwatch.plans.monitor import topic_snapshots

    acting = acting_windows(topic_snapshots(spark, small_dir))
    cols = ["host", "window_start", "size_before", "size_after", "changed"]
    one = run_controller(acting).select(*cols)
    for seconds in (1, 7, 60):
        chunked = run_controller_chunked(acting, chunk_seconds=seconds).select(*cols)
        assert one.exceptAll(chunked).count() == 0 and chunked.exceptAll(one).count() == 0


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 50), frees, st.integers(0, 70_000_000_000)),
                min_size=1, max_size=50))
def test_chunked_walk_property(spark, rows):
    from tierwatch.operators.controller import acting_windows, run_controller, run_controller_chunked

    seen, uniq = set(), []
    for h, s, f, u in rows:
        if (h, s) not in seen:
            seen.add((h, s))
            uniq.append((h, s, f, u))
    acting = acting_windows(snapshots(spark, uniq))
    cols = ["host", "window_start", "size_after"]
    one = sorted(map(tuple, run_controller(acting).select(*cols).collect()))
    chunked = sorted(map(tuple, run_controller_chunked(acting, chunk_seconds=4).select(*cols).collect()))
    assert one == chunked
