"""The metric topic: Kafka records, read live or from a Parquet dump.

Both paths give Spark's Kafka source schema, so every transform downstream
works the same on a live topic, a replayed dump and a stream of dump files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwatch.sources.tables import table_path

# Spark's Kafka source schema.
KAFKA_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

RECORD_IDENTITY = ["topic", "partition", "offset"]

# seq orders records the way a consumer of one partition sees them:
# offset first, the partition number breaking ties between partitions.
SEQ_PARTITION_FACTOR = 65536


#: Session setting: tasks to which records of a dump are dealt before decoding (unset or 0: as its files split).
SPREAD_SETTING = "spark.tierwatch.topic.spread"


def seq_of(offset: Column, partition: Column) -> Column:
    """Arrival order key: offset * 65536 + partition."""
    return offset.cast("long") * F.lit(SEQ_PARTITION_FACTOR) + partition.cast("long")


def read_topic_dump(spark: SparkSession, path: str, spread: int | None = None) -> DataFrame:
    """Read Kafka records dumped as Parquet with the Kafka source schema.

    Parquet splits no finer than a row group. For a dump written as a few big row
    groups, ``spread`` deals the records round-robin to that many tasks before
    they are decoded, at the price of one shuffle of the raw payloads. It is off by
    default: the plan never depends on the size of the dump or the cluster. The session
    setting SPREAD_SETTING turns it on for all jobs over dumps.
    """
    messages = spark.read.schema(KAFKA_SCHEMA).parquet(path)
    spread = spread or int(spark.conf.get(SPREAD_SETTING, "0"))
    return messages.repartition(spread) if spread else messages


def read_metric_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dumped metric topic of a tables folder."""
    return read_topic_dump(spark, table_path(tables_dir, "metric_messages"))


def read_kafka(
    spark: SparkSession, bootstrap_servers: str, topic: str, **options: str
) -> DataFrame:
    """Batch read of a whole Kafka topic (needs the Spark Kafka connector)."""
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        # split offset ranges so a topic with few partitions still decodes on every core
        .option("minPartitions", str(spark.sparkContext.defaultParallelism))
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    *,
    bootstrap_servers: str | None = None,
    topic: str | None = None,
    max_files_per_trigger: int | None = None,
    spread_to: int | None = None,
    **options: str,
) -> DataFrame:
    """Streaming read of the metric topic.

    With ``bootstrap_servers`` and ``topic`` this subscribes to Kafka; with
    ``path`` it replays Parquet dump files with the same schema, one or more
    files per micro-batch.
    """
    if bootstrap_servers is not None:
        if topic is None:
            raise ValueError("topic is required with bootstrap_servers")
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("minPartitions", str(spark.sparkContext.defaultParallelism))
        )
    elif path is not None:
        reader = spark.readStream.format("parquet").schema(KAFKA_SCHEMA)
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        raise ValueError("give a dump path or a Kafka server and topic")
    for k, v in options.items():
        reader = reader.option(k, v)
    stream = reader.load(path) if bootstrap_servers is None else reader.load()
    return stream.repartition(spread_to) if spread_to else stream


def distinct_records(records: DataFrame, keys: list[str] = RECORD_IDENTITY) -> DataFrame:
    """One row per (topic, partition, offset); repeated dumps of a record are copies.

    Copies are brought together before any is dropped: ``dropDuplicates`` alone would
    first sort each input split, payloads included, though a split hardly holds copies.
    The number of tasks is given, so that they aren't merged into a few that sort much.
    """
    tasks = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return records.repartition(tasks, *keys).dropDuplicates(keys)


def topic_records(messages: DataFrame) -> DataFrame:
    """The topic as the monitor's source sees it: one row per record, in text form.

    Columns: seq, key_text, message, partition, offset, timestamp.
    """
    return distinct_records(messages).select(
        seq_of(F.col("offset"), F.col("partition")).alias("seq"),
        F.col("key").cast("string").alias("key_text"),
        F.col("value").cast("string").alias("message"),
        "partition",
        "offset",
        "timestamp",
    )
