"""Top-k rows equal those of scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest

from wordspace.llm import vector_search
from wordspace.llm.vector_search import nearest_embeddings, quantized, top_inner_products, usable


def expected(queries, rows, k):
    out = []
    for q, vector in queries:
        scores = sorted((-sum(a * b for a, b in zip(vector, other, strict=True)), i) for i, other in rows if i != q)
        out += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("largest", [3, 10**9])
def test_equals_all_pairs(table, monkeypatch, largest):
    monkeypatch.setattr(vector_search, "SHARD", 60)
    monkeypatch.setattr(vector_search, "QUERIES", 10)
    monkeypatch.setattr(vector_search, "BLOCK", 8)
    rng = np.random.default_rng(4)
    rows = [(i, rng.integers(-largest, largest + 1, 6).tolist()) for i in range(200)] + [(i, [1, 0, 2, 0, 0, 1]) for i in range(200, 260)]
    df = table(rows, "vec_id long, vector array<long>")
    found = top_inner_products(df.where("vec_id % 5 = 0"), df, 7)
    assert sorted(map(tuple, found.collect())) == expected([r for r in rows if r[0] % 5 == 0], rows, 7)


def test_few_and_odd_rows(table):
    rows = [(1, [1.0, 0.5]), (1, [1.0, 0.5]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (None, [1.0, 1.0]), (6, [-0.01, 2.0])]
    df = table(rows, "vec_id long, e array<double>")
    df = df.where(usable(df.e)).select("vec_id", quantized(df.e).alias("vector"))
    assert sorted(map(tuple, top_inner_products(df, df).collect())) == [(1, 1, 6, -64 + 32 * 128), (6, 1, 1, -64 + 32 * 128)]
    assert top_inner_products(df.limit(0), df.limit(0)).count() == 0


def test_table(spark, sf):
    rows = [(r.vec_id, np.floor(64 * np.array(r.embedding, float)).astype(int).tolist()) for r in spark.read.parquet(f"{sf}/embeddings.parquet").collect()]
    assert sorted(map(tuple, nearest_embeddings(spark, sf).collect())) == expected([r for r in rows if r[0] % 20 == 0], rows, 20)
