"""Peaks equal those found by walking from every cell."""

from __future__ import annotations

import random

import pytest

from wordspace.operators.regions import density_regions, region_labels


@pytest.mark.parametrize("most", [1, 3, 1000])
def test_peaks_equal_walks(spark, most):
    made = random.Random(most)
    cells = {(x, y): made.randint(1, most) for x in range(14) for y in range(9) if made.random() < 0.8}
    cells |= {(x, 20): x + 1 for x in range(40)}  # a long way up

    def up(cell):
        around = [(cell[0] + dx, cell[1] + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
        return min((c for c in around if c in cells), key=lambda c: (-cells[c], c))

    wanted = {}
    for cell in cells:
        peak = cell
        while up(peak) != peak:
            peak = up(peak)
        wanted[cell] = peak
    found = density_regions(spark.createDataFrame([(*c, n) for c, n in cells.items()], "cx int, cy int, n_words long"))
    assert {(r.cx, r.cy): tuple(r.peak) for r in found.collect()} == wanted


def test_labels(spark):
    near = [("a", 0.01, 0.01), ("b", 0.01, 0.02), ("c", 0.02, 0.01), ("far", 0.9, 0.9)]
    words = spark.createDataFrame(near, "word string, nx double, ny double")
    counts = spark.createDataFrame([("b", 5), ("c", 7), ("other", 9)], "word string, n long")
    found = region_labels(words, counts, n=2, cells=4).orderBy("rank").collect()
    assert [(r.rank, r.word, r.n_occurrences, r.n_words) for r in found] == [(1, "c", 7, 3), (2, "b", 5, 3)]
    assert region_labels(words.limit(0), counts).count() == 0
