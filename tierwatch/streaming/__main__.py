"""Run the monitor as a service until it is stopped.

    python -m tierwatch.streaming --topic.in metrics --topic.out signals --work /shared/monitor \\
        --bootstrap.servers broker:9092 --security.protocol SSL

Any other ``--name value`` is a Kafka client property for reading and
writing. Without ``--bootstrap.servers``, ``topic.in`` is a folder of dumped
records that is watched for new files, and the output goes to the work folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tierwatch.config import WATERMARK_DELAY
from tierwatch.sources.sinks import kafka_options
from tierwatch.sources.topic import read_topic_stream
from tierwatch.streaming.jobs import run_live_monitor


def parse(argv: list[str] | None = None) -> tuple[argparse.Namespace, dict[str, str]]:
    """The service's own arguments, and all others as client properties."""
    parser = argparse.ArgumentParser(prog="tierwatch.streaming", description=__doc__.splitlines()[0], allow_abbrev=False)
    parser.add_argument("--topic.in", dest="topic_in", required=True)
    parser.add_argument("--topic.out", dest="topic_out", required=True)
    parser.add_argument("--work", required=True, help="shared folder for checkpoints, signals and rejects")
    parser.add_argument("--delay", default=WATERMARK_DELAY, help="how far the watermark stays behind")
    parser.add_argument("--every", default="1 second", help="time between micro-batches")
    parser.add_argument("--starting-offsets", default="earliest", help="where the first run begins to read a Kafka topic: earliest, latest or offsets as JSON")
    parser.add_argument("--topic-partitions", type=int, help="partitions of the output topic, to keep hosts in order")
    args, rest = parser.parse_known_args(argv)
    if len(rest) % 2 or not all(name.startswith("--") for name in rest[::2]):
        parser.error("client properties are given as --name value")
    return args, {name[2:]: value for name, value in zip(rest[::2], rest[1::2])}


def main(argv: list[str] | None = None) -> None:
    args, properties = parse(argv)
    spark = SparkSession.builder.appName("tierwatch-monitor").getOrCreate()
    servers = properties.get("bootstrap.servers")
    if servers:
        options = kafka_options(properties) | {"startingOffsets": args.starting_offsets}
        messages = read_topic_stream(spark, bootstrap_servers=servers, topic=args.topic_in, **options)
    else:
        messages = read_topic_stream(spark, args.topic_in)
    run_live_monitor(
        spark,
        messages,
        args.work,
        every=args.every,
        delay=args.delay,
        topic_out=args.topic_out,
        topic_partitions=args.topic_partitions,
        client_properties=properties if servers else None,
    )


if __name__ == "__main__":
    main()
