"""Helpers to build Kafka-shaped test input."""

from __future__ import annotations

import datetime as dt
import json

from tierwatch.sources.topic import KAFKA_SCHEMA

BASE_TS = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def metric_json(host="node0", plugin="memory", plugin_instance="", type_="memory",
                type_instance="free", value=2147483648, time=1704067200.9, interval=1.0) -> str:
    obj = {
        "values": [value], "dstypes": ["gauge"], "dsnames": ["value"], "time": time,
        "interval": interval, "host": host, "plugin": plugin, "plugin_instance": plugin_instance,
        "type": type_, "type_instance": type_instance,
    }
    return json.dumps([obj])


def kafka_frame(spark, payloads, partition=0, start_offset=0, topic="collectd-metrics", offsets=None):
    """Kafka records holding ``payloads`` (str, bytes or None) at consecutive (or given) offsets."""
    rows = []
    for i, p in enumerate(payloads):
        value = p.encode("utf-8") if isinstance(p, str) else p
        offset = offsets[i] if offsets is not None else start_offset + i
        rows.append((None, value, topic, partition, offset, BASE_TS + dt.timedelta(seconds=i), 1))
    return spark.createDataFrame(rows, KAFKA_SCHEMA)
