"""URL filtering by dated lists: every capture is judged by the entries in force when it was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turns dated list changes into intervals in which an entry is in force.

    ``entries`` has list, verdict (block or allow), pattern, changed_at and
    change (add or remove). A pattern is a host, which also covers its
    subdomains, or a host with a path, which covers everything below the path.
    An entry holds from an addition to the list's next change of that pattern; of several
    changes at one moment a removal counts last. Rows with a null pattern, list or
    time are ignored. Returns list, verdict, pattern, active_from and
    active_to (exclusive; null: still in force).
    """
    pattern = F.regexp_replace(F.lower(F.trim("pattern")), r"^[a-z]+://|/+$", "")
    changes = entries.select("list", "verdict", pattern.alias("pattern"), "changed_at", "change").where(
        "list is not null and pattern <> '' and changed_at is not null"
    )
    order = Window.partitionBy("list", "pattern").orderBy("changed_at", F.col("change") == "remove", "verdict")
    held = changes.withColumn("active_to", F.lead("changed_at").over(order)).where("change = 'add'")
    return held.where("active_to is null or active_to > changed_at").select(
        "list", "verdict", "pattern", F.col("changed_at").alias("active_from"), "active_to"
    )


def url_patterns(url: Column) -> Column:
    """Every pattern that covers a URL: its host and parent domains, and the host with each part of the path."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://", ""), r"[?#].*$", "")
    host = F.regexp_replace(F.regexp_replace(F.lower(F.substring_index(bare, "/", 1)), r"^.*@", ""), r":\d*$|\.$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.filter(F.split(F.lower(bare), "/"), lambda part: part != "")
    deeper = F.when(F.size(path) > 1, F.sequence(F.lit(2), F.size(path))).otherwise(F.array().cast("array<int>"))
    pages = F.transform(deeper, lambda n: F.concat(host, F.lit("/"), F.array_join(F.slice(path, 2, n - 1), "/")))
    return F.array_distinct(F.concat(domains, pages))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Adds to ``captures`` (url, fetched_at, other columns) the verdict of the lists at fetch time.

    The longest pattern in force decides; between lists of equally long ones a
    block wins. New columns: blocked, deciding_pattern and lists (those with any
    entry in force for the URL, sorted, comma-joined; empty if none). Captures
    without url or fetched_at match nothing and aren't blocked. Each distinct URL and time
    is looked up once, however many captures share it.
    """
    intervals = validity_intervals(entries)
    looked_up = captures.select("url", "fetched_at").where("url is not null and fetched_at is not null").distinct()
    keys = looked_up.select("url", "fetched_at", F.explode(url_patterns(F.col("url"))).alias("pattern"))
    in_force = (F.col("fetched_at") >= F.col("active_from")) & (F.col("active_to").isNull() | (F.col("fetched_at") < F.col("active_to")))
    weight = F.struct(F.length("pattern"), F.col("verdict") == "block")
    decided = (
        keys.join(intervals, "pattern")
        .where(in_force)
        .groupBy("url", "fetched_at")
        .agg(
            (F.max_by("verdict", weight) == "block").alias("blocked"),
            F.max_by("pattern", weight).alias("deciding_pattern"),
            F.array_join(F.sort_array(F.collect_set("list")), ",").alias("lists"),
        )
    )
    kept = [c for c in captures.columns if c not in ("blocked", "deciding_pattern", "lists")]
    return (
        captures.select(*kept)
        .join(decided, ["url", "fetched_at"], "left")
        .select(*kept, F.coalesce("blocked", F.lit(False)).alias("blocked"), "deciding_pattern", F.coalesce("lists", F.lit("")).alias("lists"))
    )
