"""Splitting a table by a list of ids, so that only rows likely to be listed are shuffled.

The ids become a bitmap of hashed places. Its size is fixed, so it can be
broadcast however many ids there are: more ids only let more unlisted rows
through (2 % at 1.4 million ids, all of them far beyond a billion).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Places of the whole bitmap (8 MB) and of one of its rows (4 KB, the size Spark's bitmap functions use).
PLACES, ROW_PLACES = 1 << 26, 1 << 15


def _place(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id.cast("long")), F.lit(PLACES))


def split_by_ids(rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` (doc_id and any other columns) in two parts: possibly and surely not in ``ids`` (doc_id).

    Every row is in exactly one part, rows of equal doc_id are in the same, and
    null doc_ids are never listed. A join with ``ids`` settles the first part. Make it an
    inner or outer join: Spark moves semi and anti joins ahead of this split.
    """
    place = _place(F.col("doc_id"))
    maps = F.broadcast(
        ids.where("doc_id is not null")
        .select(F.floor(place / ROW_PLACES).alias("map_row"), (place % ROW_PLACES).alias("at"))
        .repartition("map_row")
        .groupBy("map_row")
        .agg(F.bitmap_construct_agg("at").alias("bits"))
    )
    own = _place(rows["doc_id"])
    at = own % ROW_PLACES
    byte = F.conv(F.hex(F.substring(maps["bits"], F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    listed = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False)) & rows["doc_id"].isNotNull()
    joined = rows.join(maps, F.floor(own / ROW_PLACES) == maps["map_row"], "left")
    return tuple(joined.where(part).drop(maps["map_row"], maps["bits"]) for part in (listed, ~listed))
