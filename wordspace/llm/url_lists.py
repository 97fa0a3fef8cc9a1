"""Judge captured URLs by dated block and allow lists.

A list changes over time, so a capture is judged by the entries that were
active when it was fetched. Each pattern's dated entries become validity
intervals, and captures are joined to them by the patterns that can match
their URL, then by time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_patterns(url: Column) -> Column:
    """All patterns that match a URL: its host, every parent domain, and the
    host with each leading part of the path (`host/a/`, `host/a/b`).

    Hosts are compared in lower case, without user, port or trailing dot.
    Empty for text that is no absolute URL.
    """
    parts = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@\[\]]+)(?::\d*)?(/[^?#]*)?"
    host = F.regexp_replace(F.lower(F.regexp_extract(url, parts, 1)), r"\.+$", "")
    names = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(names)), lambda i: F.array_join(F.slice(names, i, F.size(names)), "."))
    path = F.regexp_extract(url, parts, 2)
    steps = F.split(path, "(?<=/)")
    paths = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.concat(host, F.array_join(F.slice(steps, F.lit(1), i), "")))
    return F.when(host != "", F.array_distinct(F.concat(domains, F.when(path != "", paths).otherwise(F.array())))).otherwise(F.array())


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated entries (pattern, action, dated) into (pattern, action, since, until).

    An entry holds until the pattern's next one; `remove` only ends what was
    before. Of entries with the same date, `block` wins over `allow` and that
    over `remove`. Hosts are compared in lower case, paths as they are, as in
    `url_patterns`. Entries lacking pattern, action or date are ignored.
    """
    weight = F.array_position(F.array(F.lit("remove"), F.lit("allow"), F.lit("block")), F.col("action"))
    host = F.substring_index("pattern", "/", 1)
    pattern = F.concat(F.lower(host), F.substring(F.col("pattern"), F.length(host) + 1, F.length("pattern")))
    dated = (entries.where("pattern is not null and dated is not null and action in ('block', 'allow', 'remove')")
             .withColumn("weight", weight).groupBy(pattern.alias("pattern"), F.col("dated").alias("since"))
             .agg(F.max_by("action", "weight").alias("action")))
    following = F.lead("since").over(Window.partitionBy("pattern").orderBy("since"))
    return dated.withColumn("until", following).where("action != 'remove'")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `blocked`, and the `pattern`, `action` and `since` that decide, to every capture.

    Captures need url and fetched_at. Of all entries active at that time, the
    longest matching pattern decides; a longer pattern is more specific. A
    capture is kept where nothing matches or url or time is null. Repeated
    rows stay. Each distinct url and time is judged once, so a much captured
    page or host costs little.
    """
    added = ["blocked", "pattern", "action", "since"]
    kept = captures.select([c for c in captures.columns if c not in added])
    asked = kept.select(F.col("url").alias("_url"), F.col("fetched_at").alias("_at")).where("_url is not null and _at is not null").distinct()
    intervals = validity_intervals(entries)
    active = (F.col("since") <= F.col("_at")) & (F.col("until").isNull() | (F.col("_at") < F.col("until")))
    decided = (asked.withColumn("pattern", F.explode(url_patterns(F.col("_url")))).join(intervals, "pattern").where(active)
               .groupBy("_url", "_at").agg(F.max(F.struct(F.length("pattern").alias("length"), "pattern", "action", "since")).alias("entry")))
    return (kept.join(decided, (F.col("url") == F.col("_url")) & (F.col("fetched_at") == F.col("_at")), "left")
            .select(*kept.columns, F.coalesce(F.col("entry.action") == "block", F.lit(False)).alias("blocked"),
                    "entry.pattern", "entry.action", "entry.since"))
