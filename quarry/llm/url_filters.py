"""Filtering of page captures by dated lists of hosts and addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def normal_address(url: Column) -> Column:
    """Host and path of a URL in one spelling: no scheme, port, user, query, fragment or closing slash.

    The host is in lower case. Null for null and for text without a host.
    """
    bare = F.regexp_replace(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://|[?#].*$", "")
    host = F.lower(F.regexp_extract(bare, r"^(?:[^/@]*@)?([^/:@]+)", 1))
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/]*(/.*)$", 1), r"/+$", "")
    return F.when(host != "", F.concat(host, path))


def addresses(address: Column) -> Column:
    """Everything that a list entry may name to match: the address itself, its host and the host's parent domains."""
    host = F.split(F.substring_index(address, "/", 1), r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(host)), lambda i: F.array_join(F.slice(host, i, F.size(host)), ".")
    )
    return F.array_distinct(F.concat(F.array(address), parents))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Turn dated list changes into the intervals in which each entry is active.

    ``changes`` has ``list``, ``entry``, ``changed_at`` and ``active`` (true when the entry
    is added, false when it is taken off). An interval lasts from an addition to the
    next change; ``active_until`` is null while no later one is known. Several changes of an
    entry at the same moment count as one, an addition if any of them is. Rows with a
    null entry, date or state are left out.
    """
    later = Window.partitionBy("list", "entry").orderBy("changed_at")
    return (
        changes.where("entry IS NOT NULL AND changed_at IS NOT NULL AND active IS NOT NULL")
        .groupBy(F.coalesce("list", F.lit("")).alias("list"), normal_address(F.col("entry")).alias("entry"), "changed_at")
        .agg(F.max("active").alias("active"))
        .withColumn("active_until", F.lead("changed_at").over(later))
        .where("active")
        .select("list", "entry", F.col("changed_at").alias("active_from"), "active_until")
    )


def filter_urls(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Judge every capture by the list entries that were active when it was fetched.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``; ``changes`` is described at
    :func:`validity_intervals`. An entry matches its own address and, when it is a host,
    all addresses on that host and its subdomains. One row per row of ``captures``:
    ``page_id``, ``url``, ``fetched_at``, ``blocked``, ``n_entries`` (active entries that
    match), ``list`` and ``entry`` of the longest one (null without a match).

    Null and unreadable URLs and captures without a time match nothing. Repeated rows
    are judged alike. Other columns of both inputs are not read. An entry's intervals
    don't overlap, so a capture meets each matching entry once at most, however often
    that changed; the join is an equi-join on the address, which adaptive execution
    splits for hosts with very many captures.
    """
    rows = captures.select("page_id", "url", "fetched_at")
    asked = rows.select("url", "fetched_at").distinct().select("url", "fetched_at", F.explode(addresses(normal_address(F.col("url")))).alias("entry"))
    active = validity_intervals(changes)
    during = (F.col("fetched_at") >= F.col("active_from")) & (
        F.col("active_until").isNull() | (F.col("fetched_at") < F.col("active_until"))
    )
    longest = F.max(F.struct(F.length("entry").alias("size"), "entry", "list"))
    matched = (
        asked.join(active, "entry")
        .where(during)
        .groupBy(F.col("url").alias("hit_url"), F.col("fetched_at").alias("hit_at"))
        .agg(F.count("*").alias("n_entries"), longest.alias("top"))
    )
    return rows.join(matched, (F.col("url") == F.col("hit_url")) & (F.col("fetched_at") == F.col("hit_at")), "left").select(
        "page_id",
        "url",
        "fetched_at",
        F.col("n_entries").isNotNull().alias("blocked"),
        F.coalesce("n_entries", F.lit(0)).alias("n_entries"),
        F.col("top.list").alias("list"),
        F.col("top.entry").alias("entry"),
    )
