"""Article vectors equal plain averages over all tokens."""

from __future__ import annotations

import random

import numpy as np
import pytest

from wordspace.operators import article_vectors
from wordspace.operators.article_vectors import mean_vectors, related_articles


def test_equals_averages(spark, monkeypatch):
    monkeypatch.setattr(article_vectors, "ARTICLES_PER_BLOCK", 7)
    monkeypatch.setattr(article_vectors, "COUNTS_AT_ONCE", 5)
    made = random.Random(2)
    vectors = {f"w{i}": [made.gauss(0, 1) for _ in range(4)] for i in range(20)}
    texts = {n: [f"w{made.randint(0, 25)}" for _ in range(made.randint(0, 30))] for n in range(40)} | {40: ["w1"] * 500, 41: ["unknown"]}
    corpus = spark.createDataFrame(list(texts.items()), "page_id long, tokens array<string>")
    found = mean_vectors(corpus, spark.createDataFrame(list(vectors.items()), "word string, vector array<float>"))
    known = {n: [np.float32(vectors[w]).astype(float) for w in tokens if w in vectors] for n, tokens in texts.items()}
    wanted = {n: np.mean(rows, axis=0) for n, rows in known.items() if rows}
    rows = {r.page_id: r.vector for r in found.collect()}
    assert rows.keys() == wanted.keys()
    assert all(rows[n] == pytest.approx(wanted[n].tolist()) for n in rows)


def test_ties_and_equal_texts(spark):
    corpus = spark.createDataFrame([(n, ["a", "b"]) for n in (-3, 2, 10, 100)] + [(7, ["zero"]), (8, [])], "page_id long, tokens array<string>")
    vectors = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 1.0]), ("zero", [0.0, 0.0])], "word string, vector array<double>")
    found = [tuple(r) for r in related_articles(corpus, vectors, 2).where("page_id = 10").orderBy("rank").collect()]
    assert found == [(10, 1, -3, 1.0), (10, 2, 2, 1.0)]


def test_long_articles_are_spread_over_more_blocks(spark, monkeypatch):
    plain = article_vectors._means

    def small(counts, vectors):
        assert len(counts) < 400, "a block holds a third of all word counts"
        return plain(counts, vectors)

    monkeypatch.setattr(article_vectors, "_means", small)
    monkeypatch.setattr(article_vectors, "COUNTS_PER_BLOCK", 60, raising=False)
    words = [f"w{i}" for i in range(30)]
    corpus = spark.createDataFrame([(n, words) for n in range(40)], "page_id long, tokens array<string>")
    vectors = spark.createDataFrame([(w, [1.0, float(i)]) for i, w in enumerate(words)], "word string, vector array<double>")
    assert {tuple(r.vector) for r in mean_vectors(corpus, vectors).collect()} == {(1.0, 14.5)}
