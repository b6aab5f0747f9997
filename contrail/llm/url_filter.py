"""Judge page captures by the URL lists that were in force when they were fetched.

List entries are dated: each says that a pattern was put on a list or taken off.
They become validity intervals, and every capture is compared with the intervals
that hold its fetch time. A pattern is a host (``example.com`` covers its
subdomains too) or a host with leading path segments (``example.com/forum``).

At equal times a removal wins. Entries without list, pattern or time are left
out. Repeated entries count once, repeated captures keep their rows. A capture
with a null or unreadable URL, or without a fetch time, is on no list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``(list, pattern, valid_from, valid_to)``; an open interval has no end.

    ``entries`` has ``list``, ``pattern``, ``changed_at`` and ``listed`` (true
    when put on the list, false when taken off).
    """
    dated = (entries.where("list IS NOT NULL AND pattern IS NOT NULL AND changed_at IS NOT NULL")
             .groupBy("list", F.lower(F.regexp_replace("pattern", "/+$", "")).alias("pattern"), "changed_at")
             .agg(F.min(F.coalesce("listed", F.lit(False))).alias("listed")))
    order = Window.partitionBy("list", "pattern").orderBy("changed_at")
    return (dated.withColumn("valid_to", F.lead("changed_at").over(order)).where("listed")
            .select("list", "pattern", F.col("changed_at").alias("valid_from"), "valid_to"))


def url_patterns(url: Column) -> Column:
    """Every pattern that covers a URL: its host's suffixes, and its path's beginnings."""
    place = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)(?::\d*)?([^?#]*)", 1)
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+([^?#]*)", 1)
    host = F.lower(place)
    labels = F.split(host, r"\.")
    steps = F.filter(F.split(F.lower(path), "/"), lambda s: s != "")
    suffixes = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.transform(steps, lambda _, i: F.concat_ws("/", host, F.slice(steps, F.lit(1), i + 1)))
    return F.when(host != "", F.array_distinct(F.concat(suffixes, paths)))


def listed_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """The captures with ``lists``, the lists that held their URL at ``fetched_at``.

    A column ``lists`` that the captures already have is replaced.

    Patterns are matched by equality within a calendar year, so one frequent host
    meets only its own few intervals, and Spark can split its captures.
    """
    visits = captures.select("url", "fetched_at").where("url IS NOT NULL AND fetched_at IS NOT NULL").distinct()
    wanted = visits.select("url", "fetched_at", F.explode(url_patterns(F.col("url"))).alias("pattern"),
                           F.year("fetched_at").alias("year"))
    # Entries still in force reach to the year of the last capture.
    latest = visits.agg(F.year(F.max("fetched_at"))).first()[0]
    last = F.greatest(F.year("valid_from"), F.coalesce(F.year("valid_to"), F.lit(latest).cast("int")))
    intervals = validity_intervals(entries).withColumn(
        "year", F.explode(F.sequence(F.year("valid_from"), last)))
    met = (wanted.join(intervals, ["pattern", "year"])
           .where("fetched_at >= valid_from AND (valid_to IS NULL OR fetched_at < valid_to)")
           .groupBy("url", "fetched_at").agg(F.sort_array(F.collect_set("list")).alias("lists")))
    rows, met = captures.alias("capture"), met.alias("met")
    same = (F.col("capture.url") == F.col("met.url")) & (F.col("capture.fetched_at") == F.col("met.fetched_at"))
    own = [F.col(f"capture.`{name}`") for name in captures.columns if name.lower() != "lists"]
    return rows.join(met, same, "left").select(
        *own, F.coalesce("met.lists", F.array().cast("array<string>")).alias("lists"))
