"""tierwatch: host telemetry and in-memory tier control on Apache Spark.

Decodes collectd JSON metrics from a Kafka topic (or a dump of it), reduces
them to per-host one-second snapshots, and runs a feedback controller that
sizes each host's in-memory storage tier, emitting an eviction signal
whenever the size changes. Batch jobs and Structured Streaming jobs share the
same DataFrame transforms.
"""

from tierwatch.config import ControllerSettings, DEFAULT_SETTINGS

__all__ = ["ControllerSettings", "DEFAULT_SETTINGS"]
