"""Decode the metric topic into typed metric records.

``decode_records`` is narrow (no shuffle): every Kafka record becomes one
row with the decoded fields and a ``reason`` that is null for valid records.
Removing repeated dumps of a record needs a shuffle, so it is a separate
step that callers take only where a count depends on it; the snapshot
aggregation does not need it, because the last-arrival pick is idempotent
on identical copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.decode import (
    METRIC_COLUMNS,
    all_records,
    as_record,
    exact_time_ms,
    WRITTEN_AMOUNTS_SHAPE,
    value_arrays,
    written_numbers,
    first_object,
    metric_fields,
    document_of,
    parse_wrapped,
    payload_text,
)
from tierwatch.sources.topic import RECORD_IDENTITY, distinct_records, seq_of

SOURCE_COLUMNS = ["topic", "partition", "offset", "timestamp"]


def decode_records(
    messages: DataFrame,
    *,
    all_objects: bool = False,
    with_exact_time: bool = False,
    with_arrays: bool = False,
) -> DataFrame:
    """Decode every Kafka record; invalid ones carry a ``reason``.

    Columns: the metric columns, ``reason``, the record's topic, partition,
    offset and timestamp, and ``payload`` (the value bytes). With
    ``all_objects`` a record gives one row per element of its payload array,
    numbered by ``pos``, and a payload that is not JSON gives none.
    """
    value = F.col("value")
    text = payload_text(value)
    payload_reason = (
        F.when(value.isNull(), F.lit("null_payload"))
        .when(F.length(value) == 0, F.lit("empty_payload"))
        .when(text.isNull(), F.lit("invalid_utf8"))
    )
    wrapped = messages.select(
        *SOURCE_COLUMNS,
        seq_of(F.col("offset"), F.col("partition")).alias("seq"),
        value.alias("payload"),
        payload_reason.alias("_payload_reason"),
        parse_wrapped(text).alias("_wrapped"),
    )
    docs = wrapped.select("*", document_of(F.col("_wrapped")).alias("_doc")).drop("_wrapped")
    docs = docs.withColumn(
        "_payload_reason",
        F.coalesce(F.col("_payload_reason"), F.when(F.col("_doc").isNull(), F.lit("not_json"))),
    )
    # Records come out of a generator. Catalyst pushes filters through
    # projections by inlining their expressions, which would re-run the
    # JSON parse inside every filter on a decoded field; it cannot push a
    # filter on a generator's output, so each payload is parsed once. Only
    # the records leave the generator, not the whole parsed document.
    carried = [*SOURCE_COLUMNS, "seq", "payload", "_payload_reason"]
    if all_objects:
        records = all_records(F.col("_doc"))
        recs = docs.where(F.col("_doc").isNotNull()).select(
            *carried, F.posexplode(records).alias("pos", "_rec")
        )
        extra = [F.col("pos").cast("int").alias("pos")]
    else:
        recs = docs.select(*carried, F.explode_outer(F.array(as_record(first_object(F.col("_doc"))))).alias("_rec"))
        extra = []
    pos = F.col("pos") if all_objects else 0
    written = written_numbers(F.col("payload"), pos)
    fields, reason = metric_fields(F.col("_rec"), written)
    if with_exact_time:
        extra.append(exact_time_ms(F.col("_rec"), written).alias("time_exact_ms"))
    if with_arrays:
        extra += value_arrays(F.col("_rec"), written_numbers(F.col("payload"), pos, WRITTEN_AMOUNTS_SHAPE))
    pre_reason = F.col("_payload_reason")
    return recs.select(
        *fields,
        "seq",
        F.coalesce(pre_reason, reason).alias("reason"),
        *SOURCE_COLUMNS,
        "payload",
        *extra,
    )


def valid_records(messages: DataFrame, **kwargs) -> DataFrame:
    """Valid decoded records, copies included (cheap: no shuffle)."""
    return decode_records(messages, **kwargs).where(F.col("reason").isNull())


def distinct_valid_records(messages: DataFrame, **kwargs) -> DataFrame:
    """Valid decoded records, one per (topic, partition, offset[, pos])."""
    keys = RECORD_IDENTITY + (["pos"] if kwargs.get("all_objects") else [])
    return distinct_records(valid_records(messages, **kwargs).drop("payload"), keys)


def decode_metrics(messages: DataFrame) -> DataFrame:
    """The typed metric table: one row per valid record of the topic."""
    return distinct_valid_records(messages).select(*METRIC_COLUMNS)


def decode_all_objects(messages: DataFrame) -> DataFrame:
    """One row per valid metric object of every payload array, with its position."""
    return distinct_valid_records(messages, all_objects=True).select(*METRIC_COLUMNS, "pos")


def quarantine_invalid(messages: DataFrame) -> DataFrame:
    """Records whose payload does not decode, with a short reason.

    Only the invalid rows are deduplicated, so the shuffle is small.
    Columns: seq, partition, offset, timestamp, value, reason.
    """
    bad = decode_records(messages).where(F.col("reason").isNotNull())
    return bad.dropDuplicates(RECORD_IDENTITY).select(
        "seq", "partition", "offset", "timestamp", F.col("payload").alias("value"), "reason"
    )


def require_valid(messages: DataFrame) -> DataFrame:
    """The metric table, failing the job on the first record that does not decode.

    The error text is ``Invalid record:`` followed by the payload text. The
    check sits in a filter, where column pruning cannot remove it.
    """
    failing = F.raise_error(
        F.concat(F.lit("Invalid record:"), F.coalesce(F.col("payload").cast("string"), F.lit("")))
    )
    checked = decode_records(messages).where(
        F.when(F.col("reason").isNotNull(), failing).otherwise(F.lit(True))
    )
    return distinct_records(checked.drop("payload")).select(*METRIC_COLUMNS)
