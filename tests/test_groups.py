"""Groups are complete, settled, and the same on any number of tasks."""

from __future__ import annotations

import numpy as np
import pytest

from wordspace.operators.drift import neighbourhood_drift
from wordspace.operators.groups import group_words
from wordspace.operators.vectors import served_vectors


def test_served_words(spark, sf):
    served = served_vectors(spark.read.parquet(f"{sf}/word_vectors.parquet")).select("word", "vector")
    found = {r.word: r for r in group_words(served.repartition(5)).collect()}
    again = {r.word: r for r in group_words(served.coalesce(1)).collect()}
    assert found == again and len(found) == served.count()
    vectors = {r.word: np.array(r.vector, float) for r in served.collect()}
    words = [w for w in vectors if vectors[w].any()]
    assert all((found[w].color is None) == (not vectors[w].any()) for w in vectors)
    points = np.array([vectors[w] / np.linalg.norm(vectors[w]) for w in words])
    colors = np.array([found[w].color for w in words])
    means = np.array([points[colors == c].mean(0) for c in range(10)])
    distances = np.linalg.norm(points[:, None] - means[None], axis=2)
    assert (distances[np.arange(len(words)), colors] <= distances.min(1) + 1e-9).mean() >= 0.99
    sizes = np.bincount(colors, minlength=10)
    assert sizes.min() > 0 and (np.diff(sizes) <= 0).all()
    assert all(found[w].n_words == sizes[found[w].color] for w in words)


@pytest.mark.parametrize("distinct", [0, 3, 10])
def test_few_directions(spark, distinct):
    rows = [(f"{i}-{n}", [float(j == i) * (n + 1) for j in range(10)]) for i in range(distinct) for n in range(i + 1)] + [("zero", [0.0] * 10)]
    found = {r.word: (r.color, r.n_words) for r in group_words(spark.createDataFrame(rows, "word string, vector array<double>")).collect()}
    assert found == {w: (None, None) if w == "zero" else (distinct - 1 - int(w[0]), int(w[0]) + 1) for w, _ in rows}


def test_rotation_is_no_drift(spark):
    """A turned export has the same neighbourhoods; a moved word shows."""
    made = np.random.default_rng(5)
    old = made.normal(size=(40, 6))
    turn, _ = np.linalg.qr(made.normal(size=(6, 6)))

    def table(vectors):
        return spark.createDataFrame([(f"w{n:02d}", v.tolist()) for n, v in enumerate(vectors)], "word string, vector array<double>")

    same = neighbourhood_drift(table(old), table(old @ turn)).collect()
    assert all((r.drift, r.n_kept, r.lost, r.gained) == (0.0, 5, [], []) for r in same)
    moved = old @ turn
    moved[7] = -moved[7]
    first = neighbourhood_drift(table(old), table(moved)).orderBy("rank").first()
    assert (first.word, first.n_kept) == ("w07", 0) and first.drift > 1
