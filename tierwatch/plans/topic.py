"""Jobs over the raw topic: decoding, export, catalog and data-quality checks."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwatch.functions.decode import METRIC_COLUMNS, exact_amount
from tierwatch.functions.text import export_line, sequence_number
from tierwatch.operators import decode as dec
from tierwatch.operators import snapshots as snap
from tierwatch.operators.fleet import normalized_host
from tierwatch.sources.topic import RECORD_IDENTITY, distinct_records, read_metric_messages, seq_of, topic_records

# Offsets of one partition that are searched for gaps together.
OFFSET_RANGE = 1 << 20

# Columns written by the export, in record order.
EXPORT_COLUMNS = [
    "value", "dstype", "dsname", "time_ms", "interval",
    "host", "plugin", "plugin_instance", "type", "type_instance",
]


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_metric_messages(spark, tables_dir)


def _metrics(spark: SparkSession, tables_dir: str, **kwargs) -> DataFrame:
    """Valid decoded records, one per Kafka record."""
    return dec.distinct_valid_records(_messages(spark, tables_dir), **kwargs)


def topic_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic with its record schema and arrival order, one row per record."""
    return topic_records(_messages(spark, tables_dir))


def decode_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed metric table: one row per valid record."""
    return dec.decode_metrics(_messages(spark, tables_dir))


def quarantine_invalid_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record whose payload does not decode, with a reason, set aside."""
    return dec.quarantine_invalid(_messages(spark, tables_dir))


def validate_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict decoding: the job fails on the first payload that does not decode."""
    return dec.require_valid(_messages(spark, tables_dir))


def decode_all_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid metric object of batched messages, with its array position."""
    return dec.decode_all_objects(_messages(spark, tables_dir))


def export_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded metrics as comma-terminated text lines (not meant to be parsed back)."""
    metrics = dec.decode_metrics(_messages(spark, tables_dir))
    return metrics.select("seq", export_line([F.col(c) for c in EXPORT_COLUMNS]).alias("line"))


def write_export(lines: DataFrame, path: str) -> None:
    """Write exported lines as text files, one line per record."""
    lines.select("line").write.mode("errorifexists").text(path)


def metric_values_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per data source value of multi-value metrics (load, interface counters)."""
    records = _metrics(spark, tables_dir, with_arrays=True)
    exploded = records.select(
        "seq", "host", "plugin", "plugin_instance", "type", "type_instance", "event_time",
        "dstypes_all", "dsnames_all", "amounts_written",
        F.posexplode("values_all").alias("value_index", "_element"),
    )
    return exploded.select(
        "seq",
        F.col("value_index").cast("int").alias("value_index"),
        exact_amount(F.col("_element"), F.get("amounts_written", F.col("value_index"))).alias("amount"),
        F.try_element_at("dstypes_all", F.col("value_index") + 1).alias("dstype"),
        F.try_element_at("dsnames_all", F.col("value_index") + 1).alias("dsname"),
        "host", "plugin", "plugin_instance", "type", "type_instance", "event_time",
    )


def select_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the four readings the controller looks at, named in ``metric``."""
    return snap.select_metrics(_metrics(spark, tables_dir)).select(*METRIC_COLUMNS, "metric")


def metric_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metric series the fleet sends, with volume, sender count and time range."""
    metrics = _metrics(spark, tables_dir)
    return metrics.groupBy("plugin", "plugin_instance", "type", "type_instance").agg(
        F.count("*").alias("records"),
        F.count_distinct("host").alias("hosts"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


def host_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Senders seen on the topic: volume, active range, windows and partitions per host name."""
    metrics = _metrics(spark, tables_dir)
    return metrics.groupBy("host").agg(
        F.count("*").alias("records"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.count_distinct("event_time").alias("windows"),
        F.count_distinct("partition").alias("partitions"),
    )


def host_clock_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: offset between reported event time and broker append time, in ms."""
    metrics = _metrics(spark, tables_dir, with_exact_time=True)
    skew = F.col("time_exact_ms") - F.unix_millis("timestamp")
    return metrics.groupBy("host").agg(
        F.count("*").alias("records"),
        F.min(skew).alias("min_skew_ms"),
        F.max(skew).alias("max_skew_ms"),
        F.avg(skew).alias("avg_skew_ms"),
    )


def host_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machines reporting under several spellings of their name."""
    metrics = _metrics(spark, tables_dir)
    canonical = F.split(normalized_host(F.col("host")), r"\.", 2).getItem(0)
    per_name = metrics.groupBy(canonical.alias("canonical"), "host").agg(F.count("*").alias("n"))
    grouped = per_name.groupBy("canonical").agg(
        F.array_sort(F.collect_list("host")).alias("variants"),
        F.sum("n").alias("records"),
    )
    return grouped.where(F.size("variants") >= 2)


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads stored at more than one (topic, partition, offset), with copy counts.

    Two passes keep the big shuffle small: first only a 64-bit hash of each
    payload and the record identity move, to find hashes seen at two or more
    identities; then only the records with such a hash are grouped by their
    exact bytes, so hash collisions cannot merge different payloads.
    """
    records = _messages(spark, tables_dir).where(
        F.col("value").isNotNull() & (F.length("value") > 0)
    ).select(*RECORD_IDENTITY, "value", F.xxhash64("value").alias("_h"))
    repeated = (
        records.select("_h", *RECORD_IDENTITY).distinct()
        .groupBy("_h").count().where(F.col("count") > 1).select("_h")
    )
    candidates = records.join(repeated, "_h", "left_semi").dropDuplicates(RECORD_IDENTITY)
    copies = candidates.groupBy("value").agg(
        F.count("*").alias("copies"),
        F.min(seq_of(F.col("offset"), F.col("partition"))).alias("first_seq"),
        F.max(seq_of(F.col("offset"), F.col("partition"))).alias("last_seq"),
    )
    return copies.where(F.col("copies") > 1).select(
        F.col("value").cast("string").alias("payload"), "copies", "first_seq", "last_seq"
    )


def gaps_between(present: DataFrame, range_size: int = OFFSET_RANGE) -> DataFrame:
    """Maximal runs of offsets missing from ``present`` (partition, offset) between each partition's ends.

    Offsets fall into ranges that are searched apart from each other; a gap across
    ranges shows between the last offset of one and the first of the next one that
    has any. So no task holds more than one range's offsets of a partition, and the
    result does not depend on how rows are spread over tasks.
    """
    rows = present.select("partition", "offset").distinct().withColumn("range", F.floor(F.col("offset") / F.lit(range_size)))
    within = rows.withColumn("next", F.lead("offset").over(Window.partitionBy("partition", "range").orderBy("offset")))
    ends = rows.groupBy("partition", "range").agg(F.min("offset").alias("first"), F.max("offset").alias("offset"))
    across = ends.withColumn("next", F.lead("first").over(Window.partitionBy("partition").orderBy("range")))
    pairs = within.select("partition", "offset", "next").union(across.select("partition", "offset", "next"))
    return pairs.where(F.col("next") - F.col("offset") > 1).select(
        "partition",
        (F.col("offset") + 1).alias("gap_start"),
        (F.col("next") - 1).alias("gap_end"),
        (F.col("next") - F.col("offset") - 1).alias("missing"),
    )


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing offset ranges of every topic partition."""
    return gaps_between(_messages(spark, tables_dir))


def sequence_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the publisher's numbered records on the topic, with gaps and repeats."""
    number = sequence_number(F.col("value").cast("string"))
    # numbers are taken before copies are dropped, so no payload is shuffled
    numbered = _messages(spark, tables_dir).select(*RECORD_IDENTITY, number.alias("n")).where(F.col("n").isNotNull())
    stats = distinct_records(numbered).agg(
        F.count("*").alias("records"),
        F.count_distinct("n").alias("distinct_n"),
        F.min("n").alias("min_n"),
        F.max("n").alias("max_n"),
    )
    return stats.select(
        "records",
        "distinct_n",
        "min_n",
        "max_n",
        (F.col("max_n") - F.col("min_n") + 1 - F.col("distinct_n")).alias("missing"),
        (F.col("records") - F.col("distinct_n")).alias("repeated"),
    )


def window_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How full each host window is: records, series, and whether both controller inputs came."""
    metrics = _metrics(spark, tables_dir)
    return metrics.groupBy("host", F.col("event_time").alias("window_start")).agg(
        F.count("*").alias("records"),
        F.count_distinct("plugin", "plugin_instance", "type", "type_instance").alias("series"),
        F.max(snap.reading_is("mem_free")).alias("has_free"),
        F.max(snap.reading_is("disk_used")).alias("has_used"),
    )


def masked_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows where a last-arriving -1 sentinel hid a good free-memory or used-disk reading."""
    metrics = dec.valid_records(_messages(spark, tables_dir))
    aggs = []
    for metric in ("mem_free", "disk_used"):
        is_metric = snap.reading_is(metric)
        aggs += [
            F.max_by("value", F.when(is_metric, F.col("seq"))).alias(f"{metric}_last"),
            F.max_by("value", F.when(is_metric & (F.col("value") != -1), F.col("seq"))).alias(f"{metric}_good"),
        ]
    per_window = metrics.groupBy("host", F.col("event_time").alias("window_start")).agg(*aggs)
    unpivoted = per_window.select(
        "host",
        "window_start",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("metric"),
                        F.col(f"{m}_last").alias("last"),
                        F.col(f"{m}_good").alias("hidden_value"),
                    )
                    for m in ("mem_free", "disk_used")
                ]
            )
        ),
    )
    return unpivoted.where((F.col("last") == -1) & F.col("hidden_value").isNotNull()).select(
        "host", "window_start", "metric", "hidden_value"
    )


def ambiguous_disk_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows where several mounts or units report ``df/used``, and which one the monitor used."""
    metrics = _metrics(spark, tables_dir).where(snap.reading_is("disk_used"))
    per_window = metrics.groupBy("host", F.col("event_time").alias("window_start")).agg(
        F.count_distinct("plugin_instance", "type").alias("sources"),
        F.count("*").alias("readings"),
        F.max_by(F.struct("plugin_instance", "type"), "seq").alias("chosen"),
    )
    return per_window.where(F.col("sources") > 1).select(
        "host",
        "window_start",
        "sources",
        "readings",
        F.col("chosen.plugin_instance").alias("chosen_instance"),
        F.col("chosen.type").alias("chosen_type"),
    )


def latest_host_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host's most recent value of every controller reading it sent."""
    selected = snap.select_metrics(dec.valid_records(_messages(spark, tables_dir)))
    latest = selected.groupBy("host", "metric").agg(
        F.max_by(F.struct("value", "event_time"), F.struct("event_time", "seq")).alias("rec")
    )
    return latest.select(
        "host", "metric", F.col("rec.value").alias("value"), F.col("rec.event_time").alias("event_time")
    )


# Jobs of this module: functions of (spark, tables_dir).
JOBS = [
    "topic_source",
    "decode_metrics",
    "quarantine_invalid_messages",
    "validate_metrics",
    "decode_all_objects",
    "export_records",
    "metric_values_long",
    "select_metrics",
    "metric_catalog",
    "host_activity",
    "host_clock_skew",
    "host_name_variants",
    "duplicate_messages",
    "offset_gaps",
    "sequence_check",
    "window_fill",
    "masked_readings",
    "ambiguous_disk_readings",
    "latest_host_readings",
]
