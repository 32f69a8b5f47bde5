"""Column expressions that decode collectd JSON metric objects.

A message is the UTF-8 text of one JSON document: normally an array of
metric objects, sometimes a bare object. Parsing goes through Spark's
variant type, which keeps integers and decimals exact (64-bit counters,
fractional timestamps) and records each value's JSON type, so a quoted
number is told apart from a number. Everything stays JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten fields of a collectd metric object, in the order of the record.
STRING_FIELDS = ["host", "plugin", "plugin_instance", "type", "type_instance"]

# Columns of a decoded metric record, in order.
METRIC_COLUMNS = [
    "value",
    "dstype",
    "dsname",
    "time_ms",
    "interval",
    "host",
    "plugin",
    "plugin_instance",
    "type",
    "type_instance",
    "event_time",
    "seq",
]

# Largest whole-second time whose microsecond timestamp fits in 64 bits.
_MAX_EPOCH_SECONDS = 9_223_372_036_854


def payload_text(value: Column) -> Column:
    """The payload bytes as text; null when they are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


# Closing element appended to a message before parsing; see parse_document.
_END_MARK = "tierwatch:end-of-message"


def parse_wrapped(text: Column) -> Column:
    """Parse ``[<text>,"<mark>"]`` as a variant (see ``document_of``)."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_MARK}"]')))


def document_of(wrapped: Column) -> Column:
    """The message document from ``parse_wrapped``, or null when the text is not one whole document.

    ``try_parse_json`` rejects truncated text but stops after the first
    complete value and ignores what follows, so ``{..},{..}]`` would pass.
    Parsing the text wrapped with a closing mark, in the same single pass,
    makes trailing content visible: the text is one whole document exactly
    when the wrapper holds two elements and the second is the mark.
    """
    whole = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_MARK)) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    return F.when(whole, F.try_variant_get(wrapped, "$[0]", "variant"))


# A metric object's fields as variants: one cast pulls them all out, after
# which every check and extraction works on a small scalar variant.
RECORD_SHAPE = (
    "struct<values:array<variant>,dstypes:array<variant>,dsnames:array<variant>,"
    "time:variant,interval:variant,host:variant,plugin:variant,"
    "plugin_instance:variant,type:variant,type_instance:variant>"
)


def first_object(doc: Column) -> Column:
    """Element 0 of an array document, or the document itself otherwise."""
    return F.coalesce(F.try_variant_get(doc, "$[0]", "variant"), doc)


def array_elements(doc: Column) -> Column:
    """All elements of an array document; a non-array document is one element."""
    return F.coalesce(F.try_variant_get(doc, "$", "array<variant>"), F.array(doc))


def all_records(doc: Column) -> Column:
    """Every element of a document as a record struct (see ``as_record``).

    One cast turns an array of well-formed objects into records; only when
    some element does not cast (so the cast of the whole array fails) are
    the elements cast one by one, so valid siblings of a bad element count.
    A bare object is a one-element array.
    """
    return F.coalesce(
        F.try_variant_get(doc, "$", f"array<{RECORD_SHAPE}>"),
        F.transform(array_elements(doc), as_record),
    )


def as_record(obj: Column) -> Column:
    """The object's fields as a struct of variants; null when it is not a JSON object
    or a field that must be an array is not one."""
    return F.try_variant_get(obj, "$", RECORD_SHAPE)


def _kind(v: Column) -> Column:
    """JSON type of a scalar variant (STRING, BIGINT, DECIMAL(p,s), DOUBLE, ...)."""
    return F.schema_of_variant(v)


def _is_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL")


def _is_string(kind: Column) -> Column:
    return kind == F.lit("STRING")


# Numbers in exponent notation become binary floating-point numbers when a
# variant is parsed; these shapes read the same text as exact decimals.
WRITTEN_SHAPE = "array<struct<values:array<decimal(38,18)>,time:decimal(38,18)>>"
WRITTEN_AMOUNTS_SHAPE = "array<struct<values:array<decimal(38,12)>>>"


def written_numbers(payload: Column, pos: Column | int = 0, shape: str = WRITTEN_SHAPE) -> Column:
    """The numbers of the metric object at ``pos`` as they are written in the payload."""
    return F.get(F.from_json(payload.cast("string"), shape), pos)


def _as_written(v: Column, kind: str, written: Column) -> Column:
    """A number as ``kind``; only one in exponent notation is looked up in the payload's text."""
    parsed = F.try_variant_get(v, "$", kind)
    return F.when(_kind(v) == "DOUBLE", F.coalesce(written.try_cast(kind), parsed)).otherwise(parsed)


def metric_fields(rec: Column, written: Column) -> tuple[list[Column], Column]:
    """Decoded fields of a metric record (from ``as_record``), and why it is invalid (null when valid).

    ``written`` holds the record's numbers as written (from ``written_numbers``).

    Valid when ``values`` is a non-empty array whose first element is a
    number that fits a signed 64-bit integer after truncation toward zero,
    ``dstypes`` and ``dsnames`` start with a string, ``time`` and ``interval``
    are numbers, and the five name fields are strings. Extra keys are ignored.

    The validity test is one short-circuit AND; the reason label is worked
    out only for the rare invalid record.
    """
    first_value = F.get(rec["values"], 0)
    value = _as_written(first_value, "bigint", F.get(written["values"], 0))
    time_s = _as_written(rec["time"], "bigint", written["time"])
    dstype, dsname = F.get(rec["dstypes"], 0), F.get(rec["dsnames"], 0)
    checks = [
        (rec.isNotNull(), "not_a_metric_object"),
        (_is_number(_kind(first_value)), "bad_values"),
        (value.isNotNull(), "value_out_of_range"),
        (_is_string(_kind(dstype)), "bad_dstypes"),
        (_is_string(_kind(dsname)), "bad_dsnames"),
        (_is_number(_kind(rec["time"])), "bad_time"),
        (F.abs(time_s) <= F.lit(_MAX_EPOCH_SECONDS), "time_out_of_range"),
        (_is_number(_kind(rec["interval"])), "bad_interval"),
    ] + [(_is_string(_kind(rec[name])), f"bad_{name}") for name in STRING_FIELDS]
    # a null test result (field absent) counts as a failed check
    passed = [F.coalesce(ok, F.lit(False)) for ok, _ in checks]
    valid = passed[0]
    for ok in passed[1:]:
        valid = valid & ok
    reason = F.when(valid, F.lit(None).cast("string"))
    for ok, (_, label) in zip(passed, checks):
        reason = reason.when(~ok, F.lit(label))
    fields = [
        value.alias("value"),
        F.try_variant_get(dstype, "$", "string").alias("dstype"),
        F.try_variant_get(dsname, "$", "string").alias("dsname"),
        (time_s * F.lit(1000)).alias("time_ms"),
        F.try_variant_get(rec["interval"], "$", "double").alias("interval"),
        *[F.try_variant_get(rec[name], "$", "string").alias(name) for name in STRING_FIELDS],
        F.timestamp_seconds(time_s).alias("event_time"),
    ]
    return fields, reason


def value_arrays(rec: Column, amounts: Column) -> list[Column]:
    """The whole ``values``, ``dstypes`` and ``dsnames`` arrays of a metric record.

    ``amounts_written`` has the values as written, where one is in exponent notation.
    """

    def strings(arr: Column) -> Column:
        return F.transform(arr, lambda e: F.when(_is_string(_kind(e)), F.try_variant_get(e, "$", "string")))

    return [
        rec["values"].alias("values_all"),
        F.when(F.exists(rec["values"], lambda v: _kind(v) == "DOUBLE"), amounts["values"]).alias("amounts_written"),
        strings(rec["dstypes"]).alias("dstypes_all"),
        strings(rec["dsnames"]).alias("dsnames_all"),
    ]


def exact_amount(element: Column, written: Column) -> Column:
    """A JSON number exactly as written, rounded half away from zero to 12 decimals.

    ``written`` is its decimal form for a number in exponent notation.

    Null when the element is not a number or needs more than 26 integer digits.
    """
    return F.when(
        _is_number(F.schema_of_variant(element)),
        _as_written(element, "decimal(38,12)", written),
    )


def exact_time_ms(rec: Column, written: Column) -> Column:
    """The record's ``time`` in milliseconds, exact from its decimal text, truncated toward zero."""
    t = _as_written(rec["time"], "decimal(38,18)", written["time"])
    return (t * F.lit(1000)).cast("long")
