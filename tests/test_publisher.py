import time

from pyspark.sql import functions as F

from tierwatch.functions.text import sequence_number
from tierwatch.streaming.publisher import publish_sequence


def test_publisher_numbers_from_zero_without_gaps(spark, tmp_path):
    out = str(tmp_path / "topic")
    query = publish_sequence(spark, str(tmp_path / "ck"), path=out, rows_per_second=4)
    try:
        deadline = time.time() + 60
        while time.time() < deadline and query.lastProgress is None:
            time.sleep(0.5)
        time.sleep(3)
    finally:
        query.stop()
    rows = spark.read.parquet(out).select(sequence_number(F.col("value")).alias("n"), "key").collect()
    ns = sorted(r.n for r in rows)
    assert ns and ns == list(range(len(ns)))
    assert all(r.key is None for r in rows)
