"""Close words equal those of comparing every pair."""

from __future__ import annotations

import random

import pytest

from wordspace.operators.spelling import close_words, suggestions
from wordspace.plans.requests import query_terms, suggest_known_words


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_equals_all_pairs(spark, distance):
    made = random.Random(distance)
    start = "".join(made.choices("abcdé", k=9))
    words = ["".join(made.choices("abé", k=made.randint(0, 6))) for _ in range(60)]
    for _ in range(60):  # long words that differ about where deletions stop being tried
        word = list(start + "".join(made.choices("xyz", k=5)) * made.choice([1, 1, 40]))
        for _ in range(made.randint(0, 3)):
            at = made.randrange(len(word))
            word[at : at + made.randint(0, 1)] = made.choice(["", "q", "😀"])
        words.append("".join(word))
    made.shuffle(words)
    a, b = words[:60], words[60:]
    found = close_words(spark.createDataFrame([(w,) for w in [*a, None, a[0]]], "word string"),
                        spark.createDataFrame([(w,) for w in [*b, None, b[0]]], "word string"), distance)
    plan = found._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    wanted = {(x, y, edits(x, y)) for x in a for y in b if edits(x, y) <= distance}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(wanted) and set(rows) == wanted


def test_small_tables_are_not_broadcast_once_listed(spark):
    words = spark.createDataFrame([("carriage",), ("marriage",)], "word string")
    found = close_words(words, words)
    assert found.count() == 4
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_order_of_suggestions(spark):
    candidates = spark.createDataFrame([("cat", 1), ("cats", 9), ("bat", 3), ("at", 3), ("dog", 50), ("chat", 0)], "word string, n_requests bigint")
    words = spark.createDataFrame([("cqt",), ("zzzzzz",)], "word string")
    found = suggestions(words, candidates, n=3).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [("cqt", 1, "cat", 1, 1), ("cqt", 2, "cats", 2, 9), ("cqt", 3, "at", 2, 3)]


def test_log(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    found = {(r.word, r.suggestion): r for r in suggest_known_words(spark, tables).collect()}
    asked = {r.word for r in query_terms(spark, tables).select("word").distinct().collect()}
    assert found and {w for w, _ in found} <= asked
    assert all(edits(w, s) == r.distance for (w, s), r in found.items())
