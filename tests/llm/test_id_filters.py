"""Splitting rows by a list of ids."""

from tierwatch.llm.id_filters import split_by_ids
from tierwatch.llm.near_duplicates import drop_near_duplicates


def test_every_row_is_in_one_part_and_all_listed_rows_in_the_first(spark):
    rows = [(k if k % 50 else None, f"t{k}", k, k) for k in range(-2000, 2000)] + [(7, "again", 0, 0), (2**63 - 1, "last", 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, bits string, map_row long, at int")
    ids = spark.createDataFrame([(k,) for k in range(-2000, 2000, 7)] + [(7,), (None,), (2**63 - 1,)], "doc_id long")
    possible, others = (part.collect() for part in split_by_ids(docs, ids))
    listed = {r.doc_id for r in ids.collect()} - {None}
    assert sorted(map(str, possible + others)) == sorted(map(str, docs.collect()))
    assert not listed & {r.doc_id for r in others}
    assert {r.doc_id for r in possible} >= listed & {r[0] for r in rows}
    assert len(possible) < 700


def test_no_ids_leave_all_rows_in_the_second_part(spark):
    possible, others = split_by_ids(spark.range(9).toDF("doc_id"), spark.createDataFrame([], "doc_id long"))
    assert (possible.count(), others.count()) == (0, 9)


def test_dropping_near_copies_keeps_clashing_columns_nulls_and_one_of_repeated_rows(spark):
    text = " ".join(f"w{k}" for k in range(50))
    rows = [(1, text, 5, "x"), (2, text + " more", 6, "y"), (3, "other words stand here now", 7, "z"), (3, "other words stand here now", 7, "z")]
    rows += [(None, text, 8, "n"), (None, None, 9, "n"), (4, None, 1, None), (5, "", 2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, dropped_id long, bits string")
    kept = drop_near_duplicates(docs, 80)
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(str(r) for k, r in enumerate(docs.collect()) if k not in (1, 3))
