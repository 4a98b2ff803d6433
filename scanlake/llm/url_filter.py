"""Filtering captures by a dated block list, as the list stood when each page was fetched.

A list changes: rules are added, removed and added again. Each entry holds from its date until the rule's next entry.
A capture is looked up under every rule that could cover its address, and is blocked if one of them was active then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlake.session import cut_lineage

CELL_DAYS = 30


def covering_rules(url: Column) -> Column:
    """All rules that cover an address: its host, each domain above it, and its host with each leading part of the path."""
    host = F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:\s]+?)\.?(?:[:/?#\s]|$)", 1))
    path = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/([^?#\s]*)", 1)
    labels, steps = F.split(host, r"\."), F.filter(F.split(path, "/"), lambda s: s != "")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.transform(steps, lambda _, i: F.concat_ws("/", host, F.array_join(F.slice(steps, F.lit(1), i + 1), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths))).otherwise(F.array().cast("array<string>"))


def active_intervals(entries: DataFrame) -> DataFrame:
    """(rule, listed_at, until) for which each rule was on the list; ``until`` is null while it still is.

    ``entries`` has rule, action (add or remove) and dated. Of entries of one rule and time, a removal counts last.
    Entries without a rule or date are ignored. Case counts in a rule's path, but not in its host.
    """
    rule = F.trim("rule")
    host = F.substring_index(rule, "/", 1)
    dated = (entries.where("rule is not null and dated is not null")
             .select(F.concat(F.lower(host), F.substring(rule, F.length(host) + 1, F.length(rule))).alias("rule"), "action", "dated"))
    states = dated.groupBy("rule", "dated").agg(F.min(F.coalesce(F.col("action") == "add", F.lit(False))).alias("listed"))
    after = F.lead("dated").over(Window.partitionBy("rule").orderBy("dated"))
    return states.withColumn("until", after).where("listed").select("rule", F.col("dated").alias("listed_at"), "until")


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per capture: page_id, url, fetched_at, blocked, rule, listed_at.

    ``rule`` is the most general active rule, the first in order of text among equally long ones. Captures without an
    address or a fetch time match nothing and aren't blocked; repeated captures each get a row. Other columns are
    ignored. An empty list blocks nothing.
    """
    rows = cut_lineage(captures.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", "fetched_at"))
    cell = lambda t: F.floor(F.unix_seconds(t) / (CELL_DAYS * 86400))
    span = rows.agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last")).first()
    intervals = active_intervals(entries).where((F.col("listed_at") <= F.lit(span["last"])) & (F.coalesce("until", F.lit(span["last"])) >= F.lit(span["first"])))
    by_cell = intervals.withColumn("cell", F.explode(F.sequence(
        cell(F.greatest("listed_at", F.lit(span["first"]))), cell(F.least(F.coalesce("until", F.lit(span["last"])), F.lit(span["last"]))))))
    asked = rows.where("fetched_at is not null").select("row", "fetched_at", cell(F.col("fetched_at")).alias("cell"),
                                                        F.explode(covering_rules(F.col("url"))).alias("rule"))
    hits = (asked.join(by_cell, ["rule", "cell"]).where("fetched_at >= listed_at and (until is null or fetched_at < until)")
            .groupBy("row").agg(F.min(F.struct(F.length("rule"), "rule", "listed_at")).alias("hit")))
    return rows.join(hits, "row", "left").select("page_id", "url", "fetched_at", F.col("hit").isNotNull().alias("blocked"),
                                                 F.col("hit.rule").alias("rule"), F.col("hit.listed_at").alias("listed_at"))
