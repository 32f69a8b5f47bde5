"""Writers: tables and the output topic.

The output topic takes records without a key whose value is
``host<TAB>bytes``. With a Kafka server the records go to the topic;
otherwise they go to a Parquet dump with the Kafka sink's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.text import signal_line


def signal_records(signals: DataFrame, topic_partitions: int | None = None) -> DataFrame:
    """Key-less output-topic records, each host's in window order within one partition.

    Records without a key may go to any partition of a Kafka topic. With
    ``topic_partitions`` (the topic's partition count) each record names its
    partition, one per host, so readers see a host's records in order too.
    """
    ordered = signals.repartition("host").sortWithinPartitions("host", "window_start")
    place = [F.pmod(F.hash("host"), F.lit(topic_partitions)).alias("partition")] if topic_partitions else []
    return ordered.select(
        F.lit(None).cast("binary").alias("key"),
        signal_line(F.col("host"), F.col("evict_bytes")).alias("value"),
        *place,
    )


def kafka_options(client_properties: dict[str, str]) -> dict[str, str]:
    """Kafka client properties (``bootstrap.servers``, ``security.protocol``, ...) as Spark options."""
    return {f"kafka.{name}": value for name, value in client_properties.items()}


def write_topic(
    records: DataFrame,
    *,
    path: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str | None = None,
    client_properties: dict[str, str] | None = None,
    mode: str = "append",
) -> None:
    """Write (key, value) records to a Kafka topic, or to a Parquet dump at ``path``.

    ``client_properties`` go to the Kafka producer as they are.
    """
    client_properties = dict(client_properties or {})
    if bootstrap_servers:
        client_properties["bootstrap.servers"] = bootstrap_servers
    if "bootstrap.servers" in client_properties:
        if not topic:
            raise ValueError("topic is required with a Kafka server")
        records.write.format("kafka").options(**kafka_options(client_properties)).option("topic", topic).save()
    elif path:
        records.write.mode(mode).parquet(path)
    else:
        raise ValueError("give a dump path or a Kafka server and topic")
