"""Text formats: signal records, exported metric lines, publisher sequence records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of the numbered records the test publisher writes: "Element - <n>".
SEQUENCE_PREFIX = "Element - "


def signal_line(host: Column, evict_bytes: Column) -> Column:
    """``host<TAB>bytes``: the record the storage controller reads."""
    return F.concat(host, F.lit("\t"), evict_bytes.cast("string"))


def export_line(columns: list[Column]) -> Column:
    """Each value followed by one comma, nulls written as ``null``, no quoting.

    ``concat_ws`` would skip nulls, so every field is coalesced first.
    """
    parts = []
    for c in columns:
        parts += [F.coalesce(c.cast("string"), F.lit("null")), F.lit(",")]
    return F.concat(*parts)


def sequence_record(n: Column) -> Column:
    """The publisher's record text for number ``n``."""
    return F.concat(F.lit(SEQUENCE_PREFIX), n.cast("string"))


def sequence_number(text: Column) -> Column:
    """n of a record that is exactly ``Element - <n>`` (no sign, no leading zeros), else null."""
    digits = F.regexp_extract(text, r"^Element - (0|[1-9][0-9]*)$", 1)
    return F.when(text.rlike(r"^Element - (0|[1-9][0-9]*)$"), digits.try_cast("long"))
