"""Removed bytes equal those of looking every string up in a table of all strings."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from wordspace.llm import suffix_dedup
from wordspace.llm.suffix_dedup import SortedRun, common_prefix, merge_runs, without_repeated_strings


def expected(rows, length):
    data = [(t or "").encode() for _, t in rows]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for (doc_id, _), d in zip(rows, data, strict=True):
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        out.append((doc_id or 0, len(d), bytes(b for b, g in zip(d, gone, strict=True) if not g), sum(a and not b for a, b in zip(gone, [False, *gone], strict=False))))
    return sorted(out)


@pytest.mark.parametrize("segment", [1 << 19, 90])
def test_equals_all_strings(table, monkeypatch, segment):
    monkeypatch.setattr(suffix_dedup, "SEGMENT", segment)
    rng = random.Random(segment)
    passages = ["".join(rng.choices("abcdé \n", k=rng.randrange(30, 160))) for _ in range(12)]
    rows = []
    for i in range(80):
        parts = ["".join(rng.choices("abcdé ", k=rng.randrange(80))) for _ in range(4)]
        for _ in range(rng.randrange(3)):
            p = rng.choice(passages)
            parts.insert(rng.randrange(4), p[rng.randrange(20) : len(p) - rng.randrange(20)])
        rows.append((i + 1, "".join(parts)))
    rows += [(200, "a" * 300), (201, "xy" * 60), (202, None), (203, ""), (204, "z" * 40), (205, "q" * 41), (None, rows[3][1]), (206, rows[5][1]), (206, rows[5][1])]
    found = without_repeated_strings(table([(*r, 1) for r in rows], "doc_id long, text string, row int"), 40).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, bytes(r.kept), len(r.removed)) for r in found) == expected(rows, 40)


def test_common_passage_in_many_surroundings(table, monkeypatch):
    compare = suffix_dedup._spans

    def compare_few(group, length, tables):
        assert max(Counter(suffix[: length - length // 2 + 1] for suffix, _ in group).values()) <= 30
        return compare(group, length, tables)

    monkeypatch.setattr(suffix_dedup, "_spans", compare_few)
    monkeypatch.setattr(suffix_dedup, "MOST_ALIKE", 30, raising=False)
    rng = random.Random(8)
    passage = "".join(rng.choices("abcdé \n", k=70))
    rows = [(i + 1, "".join(rng.choices("abcdé ", k=60)) + passage + "".join(rng.choices("abcdé ", k=60))) for i in range(90)]
    rows += [(i + 100, text[20:]) for i, text in rows[:5]] + [(200, "a" * 300), (201, rows[7][1]), (None, passage)]
    found = without_repeated_strings(table([(*r, 1) for r in rows], "doc_id long, text string, row int"), 40).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, bytes(r.kept), len(r.removed)) for r in found) == expected(rows, 40)


def test_merge_gives_order_and_common_prefixes():
    rng = random.Random(1)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randrange(1, 12))) for _ in range(rng.randrange(30))) for _ in range(7)]

    def coded(run):
        shared = [common_prefix(a, b, 0) for a, b in zip([b"", *run], run, strict=False)]
        return SortedRun(shared, [s[n:] for s, n in zip(run, shared, strict=True)], run)

    merged = list(merge_runs([coded(r) for r in runs]))
    words = sorted(w for r in runs for w in r)
    assert [(n, s) for n, s, _ in merged] == [(common_prefix(a, b, 0), b) for a, b in zip([b"", *words], words, strict=False)]
    assert list(merge_runs([])) == []


def test_empty_table(table):
    assert without_repeated_strings(table([], "doc_id long, text string")).count() == 0


def test_texts_are_shuffled_once(spark, table, monkeypatch):
    """Every join of the texts reads the same shuffle, with and without common strings."""
    monkeypatch.setattr(suffix_dedup, "MOST_ALIKE", 3)
    monkeypatch.setattr(suffix_dedup, "cut_lineage", lambda df: df.localCheckpoint())
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rng = random.Random(5)
        passages = ["".join(rng.choices("abcd", k=60)) for _ in range(2)]
        rows = [(i, passages[i > 5] + "".join(rng.choices("abcd", k=30))) for i in range(8)]
        found = without_repeated_strings(table(rows, "doc_id long, text string"), 40)
        assert sorted((r.doc_id, r.n_bytes, bytes(r.kept), len(r.removed)) for r in found.collect()) == expected(rows, 40)
        plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len([line for line in plan.splitlines() if "xxhash64(" in line]) == 1
