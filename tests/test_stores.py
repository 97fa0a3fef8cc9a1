"""Versioned stores: upserts in any split and order, repeats change nothing;
the result cache reuses only on unchanged input and parameters."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from wordspace.plans.stores import refresh_article_store
from wordspace.sources import store

COLS = "page_id long, revision_id long, title string, ns int, redirect_title string, revision_ts timestamp, markup string"


def rev(page, rid, day, markup):
    return (page, rid, f"T{page}", 0, None, dt.datetime(2020, 1, day), markup)


def test_article_store_any_order(spark):
    rows = [rev(1, 10, 1, "old"), rev(1, 11, 2, "new"), rev(1, 12, 2, "tie wins"), rev(2, 20, 5, "  "),
            rev(3, 30, 1, None), rev(3, 31, 3, "x"), rev(999, 1, 1, "a"), rev(999, 2, 9, "b")]
    batches = [spark.createDataFrame(rows[i::3], COLS) for i in range(3)]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i in (2, 0, 2, 1, 0):
        out = refresh_article_store(spark, batches[i], f"{root}/a")
    got = {r.page_id: (r.revision_id, r.markup, r.is_article) for r in out.collect()}
    assert got == {1: (12, "tie wins", True), 2: (20, "  ", False), 3: (31, "x", True), 999: (2, "b", True)}


def test_load_or_compute(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    calls = []

    def double(df):
        calls.append(1)
        return df.select((F.col("id") * 2).alias("v"))

    a = spark.range(10)
    r1, hit1 = store.load_or_compute(a, {"k": 1}, root, double)
    r2, hit2 = store.load_or_compute(spark.range(10).repartition(3), {"k": 1}, root, double)
    r3, hit3 = store.load_or_compute(spark.range(11), {"k": 1}, root, double)
    r4, hit4 = store.load_or_compute(a, {"k": 2}, root, double)
    assert (hit1, hit2, hit3, hit4) == (False, True, False, False)
    assert sorted(r[0] for r in r2.collect()) == list(range(0, 20, 2))
    assert len(calls) == 3


def keyed(spark, *rows):
    return spark.createDataFrame(rows, "k long, v string")


def files(root):
    return {str(p): p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet")}


def test_upserts_touch_only_their_buckets(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    table = store.VersionedTable(spark, root, buckets=16)
    assert table.upsert(keyed(spark), "k", ["v"]) is None
    table.upsert(keyed(spark, *((n, "a") for n in range(200)), (None, "a")), "k", ["v"])
    before = files(root)
    table = store.VersionedTable(spark, root, buckets=5)  # a stored table keeps its buckets
    now = table.upsert(keyed(spark, (7, "b"), (7, "c"), (3, "A")), "k", ["v"])
    assert {r.k: r.v for r in now.collect()} == {n: "c" if n == 7 else "a" for n in [*range(200), None]}
    added = files(root).keys() - before.keys()
    assert all(files(root)[name] == time for name, time in before.items())
    assert 1 <= len({Path(name).parent for name in added}) <= 2
    for value in "def":
        now = table.upsert(keyed(spark, (7, value)), "k", ["v"])
    assert now.where("k = 7").first().v == "f" and now.count() == 201
    assert sorted(map(len, table.copies().values()))[-1] == 2  # the current copy and the one before


def test_other_runs_files_stay(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    table = store.VersionedTable(spark, root, buckets=1)
    table.upsert(keyed(spark, (1, "a")), "k", ["v"])
    monkeypatch.setattr(store, "_written", set())
    for value in "bcd":
        table.upsert(keyed(spark, (1, value)), "k", ["v"])
    assert table.copies() == {"0-of-1": [1, 3, 4]}


def test_unfinished_version_is_ignored(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    table = store.VersionedTable(spark, root)
    table.upsert(keyed(spark, (1, "a")), "k", ["v"])
    # A writer stopped half-way leaves a version folder without its marker.
    bucket = next(iter(table.copies()))
    keyed(spark, (9, "partial")).write.parquet(f"{root}/v=2/bucket={bucket}")
    assert table.versions() == [1]
    assert [tuple(r) for r in table.current().collect()] == [(1, "a")]
    assert [tuple(r) for r in table.upsert(keyed(spark, (1, "b")), "k", ["v"]).collect()] == [(1, "b")]
    assert table.versions() == [1, 2]
