import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from util import kafka_frame, metric_json

EPOCH = 1794834000


def free_record(sec, v):
    return metric_json(host="h", value=v, time=EPOCH + sec + 0.5)


def write_batch(spark, folder, index, rows, offsets):
    """One dump file per micro-batch; the offset of each record is its arrival order."""
    df = kafka_frame(spark, [free_record(s, v) for s, v in rows], offsets=offsets)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"batch={index:03d}"))


def windows(host, readings):
    """Records of (second, free memory, used disk), made up for the tests."""
    for second, free, used in readings:
        yield metric_json(host=host, value=free, time=EPOCH + second + 0.1)
        yield metric_json(host=host, plugin="df", plugin_instance="mnt-ramdisk", type_="df_complex",
                          type_instance="used", value=used, time=EPOCH + second + 0.2)


def dump(spark, folder, batch, payloads, first_offset=0):
    path = os.path.join(folder, f"batch={batch}")
    kafka_frame(spark, list(payloads), start_offset=first_offset).coalesce(1).write.parquet(path)


def test_a_batch_run_continues_from_the_stopped_monitor(spark, small_dir):
    from tierwatch.plans import monitor, reports
    from tierwatch.streaming.saved_sizes import stored_sizes_from_state

    sizes = stored_sizes_from_state(spark, small_dir)
    last = reports.host_snapshots(spark, small_dir).agg(F.max("window_start")).first()[0] - dt.timedelta(seconds=1)
    starts = sizes.select("host", F.col("size_bytes").alias("start_size"), F.col("window_start").alias("after"))
    resumed = monitor.signals_from_trace(monitor.controller_trace(monitor.topic_snapshots(spark, small_dir), start_sizes=starts))
    rest = monitor.eviction_signals(spark, small_dir).where(F.col("window_start") + F.expr("INTERVAL 1 SECOND") > F.lit(last))
    assert sizes.count() and sorted(map(tuple, resumed.collect())) == sorted(map(tuple, rest.collect()))


def test_saved_sizes_keep_the_latest_of_each_host(spark, tmp_path):
    from tierwatch.plans.monitor import new_checkpoint_rows, read_saved_sizes, save_sizes

    path, at = str(tmp_path / "sizes"), lambda s: dt.datetime(2026, 1, 1, 0, 0, s)
    assert read_saved_sizes(spark, path) is None
    for k, rows in enumerate([[("a", at(1), 10), ("b", at(5), 20)], [("a", at(2), 30), ("b", at(3), 40), ("c", at(1), 50)]]):
        save_sizes(spark, new_checkpoint_rows(spark.createDataFrame(rows, "host string, window_start timestamp, size_bytes long"), 100 * k), path)
    assert sorted((r.host, r.size_bytes) for r in read_saved_sizes(spark, path).collect()) == [("a", 30), ("b", 20), ("c", 50)]


@pytest.fixture(scope="module")
def dumps(spark, tmp_path_factory):
    """Tables folders that hold one made-up topic as a single file and as a folder of part files."""
    pressure = [(s, 0 if s < 4 else 68719476736, 1 << 30) for s in [*range(8), 30, 31]]
    topic = kafka_frame(spark, [*windows("a", pressure), *windows("b", pressure)]).toArrow()
    one, parts = (tmp_path_factory.mktemp(name) for name in ("one", "parts"))
    pq.write_table(topic, one / "metric_messages.parquet")
    (parts / "metric_messages.parquet").mkdir()
    for k in range(0, topic.num_rows, 15):
        pq.write_table(topic.slice(k, 15), parts / "metric_messages.parquet" / f"part-{k}.parquet")
    return str(one), str(parts)
