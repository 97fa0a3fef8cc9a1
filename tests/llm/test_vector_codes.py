"""Codes and codebooks equal plain k-means over all distances."""

from __future__ import annotations

import math
import random

import pytest

from wordspace.llm.vector_codes import coded_embeddings, compress_vectors


def plain(rows, parts, entries, rounds, scale):
    """(codes, error) by row, and codebooks, with whole numbers of any size."""
    rows = [[math.floor(scale * x) if abs(x) < 2**40 else int(x) * scale for x in vector] for vector in rows]
    size, books, codes = len(rows[0]), [], []
    for p in range(parts):
        mine = [r[p * size // parts : (p + 1) * size // parts] for r in rows]
        book = mine[:entries]

        def nearest(part, book):
            return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), i) for i, e in enumerate(book))

        for _ in range(rounds):
            groups = {}
            for part in mine:
                groups.setdefault(nearest(part, book)[1], []).append(part)
            book = [[sum(c) // len(groups[i]) for c in zip(*groups[i], strict=True)] if i in groups else e for i, e in enumerate(book)]
        books.append(book)
        codes.append([nearest(part, book) for part in mine])
    return [(bytes(i for _, i in row), sum(e for e, _ in row)) for row in zip(*codes, strict=True)], books


@pytest.mark.parametrize(("size", "scale", "grain"), [(8, 4096, 0.0), (7, 1, 1.0), (4, 4096, 1e25)])
def test_equals_plain(table, size, scale, grain):
    made = random.Random(7)
    rows = []
    for n in range(400):
        centre = made.choice([-2.0, 0.0, 1.0, 3.0])
        vector = [centre + made.gauss(0, 0.7) for _ in range(size)]
        rows.append((n, [round(x) * grain if grain else x for x in vector], "x"))
    codes, books = plain([r[1] for r in rows], 3, 16, 4, scale)
    found, found_books = compress_vectors(table(rows, "vec_id long, vector array<double>, error string"), ("vec_id",), 3, 16, 4, scale)
    assert found_books == books
    wanted = {n: (c, e if e < 2**63 else None) for n, (c, e) in enumerate(codes)}
    assert {r.vec_id: (bytes(r.codes), r.error) for r in found.collect()} == wanted


def test_odd_rows(table):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, None), (3, [None, 1.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (None, [5.0, 5.0]), (6, [1.0]), (7, []), (8, [-0.5, 4.0])]
    df = table(rows, "vec_id long, vector array<double>")
    found, books = compress_vectors(df, parts=2, scale=1)
    assert books == [[[2], [-1]], [[2], [4]]]
    assert sorted((r.vec_id or 0, bytes(r.codes), r.error) for r in found.collect()) == [(0, b"\0\1", 10), (1, b"\0\0", 1), (1, b"\0\0", 1), (8, b"\1\1", 0)]
    empty, none = compress_vectors(df.where("vec_id = 2"))
    assert (empty.count(), none) == (0, [])


def test_table(spark, sf):
    rows = sorted((r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{sf}/embeddings.parquet").collect())
    codes, _ = plain([r[1] for r in rows], 8, 16, 6, 4096)
    labels = {}
    for (_, _, label), (_, error) in zip(rows, codes, strict=True):
        labels[label] = labels.get(label, 0) + error
    wanted = [(i, code.hex(), error, labels[label]) for (i, _, label), (code, error) in zip(rows, codes, strict=True)]
    assert sorted(tuple(r)[:4] for r in coded_embeddings(spark, sf).collect()) == wanted
