"""Ordered walks over the histories of many hosts.

Rows are hash-partitioned by host, sorted by time with Spark's external sort and
streamed through Arrow batches. A walker sees one host's rows in order and keeps what it
needs, so memory doesn't grow with the rows of a host unless the walker's does.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tierwatch.sources.storage import ship_package


class Walker(Protocol):
    def see(self, *values) -> None:
        """Take the host's next row."""

    def rows(self) -> Iterable[tuple]:
        """What is to say about the host, once all its rows are seen."""


def walk_hosts(df: DataFrame, columns: list[str], walker: Callable[[], Walker], schema: str) -> DataFrame:
    """One walk per ``host`` over ``columns``, in the order of the first of them.

    Returns ``host`` and the columns of ``schema``, which the walker's rows hold.
    """
    ship_package(df.sparkSession)
    out = StructType.fromDDL(f"host string, {schema}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(out)

        def told(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(arrow.names, r)) for r in rows], schema=arrow)

        host, current = None, None
        for batch in batches:
            done = []
            for name, *values in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or name != host:
                    done += [(host, *r) for r in current.rows()] if current else []
                    host, current = name, walker()
                current.see(*values)
            yield told(done)
        yield told([(host, *r) for r in current.rows()] if current else [])

    ordered = df.select("host", *columns).repartition("host").sortWithinPartitions("host", columns[0])
    return ordered.mapInArrow(run, out)
