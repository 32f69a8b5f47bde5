"""The numbered-record publisher: ``Element - n`` records to a topic.

A connectivity check for the topic: a rate source numbers records from 0
at a fixed rate, and the stream writes them without a key. The consumer
side is ``sequence_check``, which counts them and reports gaps and repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierwatch.functions.text import sequence_record

# Default rate: one record every 500 ms.
ROWS_PER_SECOND = 2


def sequence_stream(spark: SparkSession, rows_per_second: int = ROWS_PER_SECOND) -> DataFrame:
    """Records ``Element - 0``, ``Element - 1``, ... at ``rows_per_second``, as (key, value)."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
    return rate.select(F.lit(None).cast("binary").alias("key"), sequence_record(F.col("value")).alias("value"))


def publish_sequence(
    spark: SparkSession,
    checkpoint_dir: str,
    *,
    path: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str | None = None,
    rows_per_second: int = ROWS_PER_SECOND,
) -> StreamingQuery:
    """Start publishing to a Kafka topic, or to a Parquet dump at ``path``; returns the running query."""
    writer = sequence_stream(spark, rows_per_second).writeStream.option("checkpointLocation", checkpoint_dir)
    if bootstrap_servers:
        if not topic:
            raise ValueError("topic is required with bootstrap_servers")
        writer = writer.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
    elif path:
        writer = writer.format("parquet").option("path", path)
    else:
        raise ValueError("give a dump path or a Kafka server and topic")
    return writer.trigger(processingTime="500 milliseconds").start()
