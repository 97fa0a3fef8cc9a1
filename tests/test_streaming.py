"""Streaming jobs: restart from the checkpoint without loss or repeats, and
the same final tables as the batch jobs."""

from __future__ import annotations

import datetime as dt
import tempfile
import time

from pyspark.sql import functions as F
from wordspace.sources.store import VersionedTable
from wordspace.sources.tables import read_table
from wordspace.streaming import counts, upserts


def feed(spark, parts, schema, start):
    """Append each part as a new file; run the stream after the first half
    and again, restarted, after the rest."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, sink, ckpt = f"{root}/src", f"{root}/sink", f"{root}/ckpt"
    half = len(parts) // 2
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(src)
        if i in (half - 1, len(parts) - 1):
            stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
            qs = start(stream, sink, ckpt)
            for q in qs if isinstance(qs, tuple) else (qs,):
                q.awaitTermination()
    return sink


def t(minutes):
    return dt.datetime(2026, 3, 1, 0, 0) + dt.timedelta(minutes=minutes)


def test_counts_drop_late_rows(spark):
    # Made-up request rows: (query_id, session_id, asked_at, logged_at), in log order.
    rows = [(1, 7, t(0), t(1)), (2, 7, t(5), t(6)), (2, 7, t(5), t(6)), (3, None, t(200), t(201)),
            (4, 8, t(130), t(202)),  # 70 min before the max so far: late
            (5, 8, t(150), t(203)),  # 50 min before: kept
            (6, 9, t(11), t(400)), (7, 9, t(205), t(401)), (8, 1, t(204), t(401))]
    schema = "query_id long, session_id long, asked_at timestamp, logged_at timestamp"
    df = spark.createDataFrame(rows, schema)
    parts = [df.where(F.col("logged_at") <= t(6)), df.where(F.col("logged_at").between(t(7), t(202))),
             df.where(F.col("logged_at").between(t(203), t(300))), df.where(F.col("logged_at") > t(300))]
    sink = feed(spark, parts, df.schema, counts.start_count_stream)
    got = {r.window_start: (r.n_queries, r.n_sessions) for r in counts.window_counts(spark, sink).collect()}
    assert got == {t(0): (2, 1), t(200): (3, 2), t(150): (1, 1)}
    assert counts.late_rows(spark, sink) == 2


def test_requests_logged_together_count_alike_in_any_batch(spark):
    # Made-up rows: two requests logged at the same moment arrive in two batches.
    rows = [(1, 1, t(0), t(1)), (2, 1, t(200), t(5)), (3, 1, t(100), t(5)), (4, 1, t(130), t(6))]
    df = spark.createDataFrame(rows, "query_id long, session_id long, asked_at timestamp, logged_at timestamp")
    parts = [df.where("query_id < 3"), df.where("query_id = 3"), df.where("query_id = 4")]
    sink = feed(spark, parts, df.schema, counts.start_count_stream)
    assert counts.late_rows(spark, sink) == 1          # only the one logged after the latest
    assert {r.window_start for r in counts.window_counts(spark, sink).collect()} == {t(0), t(200), t(100)}


def test_article_stream_equals_batch(spark, sf):
    rev = read_table(spark, sf, "wiki_revisions").select(
        "page_id", "revision_id", "title", "ns", "redirect_title", "revision_ts", "markup")
    parts = [rev.where(F.pmod(F.col("revision_id"), F.lit(4)) == i) for i in (3, 1, 0, 2)]
    parts.append(parts[1])                       # a repeated batch
    sink = feed(spark, parts, rev.schema, upserts.start_article_updates)
    got = VersionedTable(spark, f"{sink}/articles").current()
    from wordspace.operators.articles import article_store_rows
    want = article_store_rows(rev)
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert want.select(*got.columns).exceptAll(got).count() == 0
