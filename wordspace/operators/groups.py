"""Group words by meaning: k-means that repeats exactly on any cluster.

Sums of floats depend on their order, so on how rows are spread over tasks.
Here directions are whole numbers and distances are added up element by
element; the same words always give the same groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordspace.operators.vectors import nonzero, to_double
from wordspace.session import cut_lineage

# Directions as whole numbers of this size; sums over 2^33 words still fit.
SCALE = 1 << 30
# Words per thousand that may be nearer to another group's mean in the end.
UNSETTLED = 1
MOST_ROUNDS = 300


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every centre, added first element to last."""
    total = np.zeros((len(points), len(centres)))
    for x, c in zip(points.T, centres.T, strict=True):
        total += (x[:, None] - c[None]) ** 2
    return total


def _points(batch: pd.DataFrame) -> np.ndarray:
    return np.stack(batch["point"].to_numpy()).astype(np.float64)


def _first_centres(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """Up to ``k`` distinct points, each drawn with a chance that grows with its squared distance to those before."""
    centres: list = []
    for number in range(k):
        chance = (F.pmod(F.xxhash64(F.lit(seed), F.lit(number), "word"), F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)

        def draw(batches, chosen=tuple(centres)):
            for batch in batches:
                weight = _squares(_points(batch), np.array(chosen)).min(1) if chosen else np.ones(len(batch))
                order = np.divide(-np.log(batch["chance"]), weight, out=np.full(len(batch), np.inf), where=weight > 0)
                batch = batch.assign(order=order)[np.isfinite(order)]
                yield batch.nsmallest(1, ["order"], keep="all")[["order", "word", "point"]]

        drawn = points.withColumn("chance", chance).mapInPandas(draw, "order double, word string, point array<long>")
        best = drawn.orderBy("order", "word").limit(1).collect()
        if not best:
            break
        centres.append(best[0].point)
    return np.array(centres, dtype=np.float64)


def _round(points: DataFrame, centres: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Sizes and sums of the groups around ``centres``, and how many words ``before`` put elsewhere."""
    def add(batches):
        sizes, sums, changed = np.zeros(len(centres), np.int64), np.zeros(centres.shape, np.int64), 0
        for batch in batches:
            group = _squares(_points(batch), centres).argmin(1)
            changed += int((group != _squares(_points(batch), before).argmin(1)).sum())
            sizes += np.bincount(group, minlength=len(centres))
            np.add.at(sums, group, np.stack(batch["point"].to_numpy()))
        totals = np.concatenate([[changed], sizes, sums.ravel()])
        yield pd.DataFrame({"at": np.arange(len(totals)), "total": totals})

    rows = points.mapInPandas(add, "at int, total long").groupBy("at").agg(F.sum("total")).collect()
    totals = np.zeros(1 + len(centres) * (1 + centres.shape[1]), np.int64)
    for at, total in rows:
        totals[at] = total
    return totals[1 : len(centres) + 1], totals[len(centres) + 1 :].reshape(centres.shape), int(totals[0])


def _farthest(points: DataFrame, centres: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` points farthest from their centres, ties by word."""
    def measure(batches):
        for batch in batches:
            yield batch.assign(distance=_squares(_points(batch), centres).min(1))[["word", "point", "distance"]]

    far = points.mapInPandas(measure, "word string, point array<long>, distance double")
    return np.array([r.point for r in far.orderBy(F.desc("distance"), "word").limit(n).collect()], dtype=np.float64)


def group_words(vectors: DataFrame, k: int = 10, seed: int = 42) -> DataFrame:
    """``word, color, n_words``: each word's group and the group's size.

    ``vectors`` holds ``word, vector``, a row for each word.  Words are grouped
    by the direction of their vectors; all-zero vectors have no group.  Groups
    are numbered from 0 by size, largest first, ties by their first word.
    There are fewer than ``k`` only where there are fewer distinct directions.
    """
    live = vectors.where(nonzero(F.col("vector"))).select("word", to_double(F.col("vector")).alias("v"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0).cast("double"), lambda s, x: s + x * x))
    points = cut_lineage(live.withColumn("length", length).select("word", F.transform("v", lambda x: F.round(x / F.col("length") * SCALE).cast("long")).alias("point")))
    centres = _first_centres(points, k, seed)
    if not len(centres):
        return vectors.select("word", F.lit(None).cast("int").alias("color"), F.lit(None).cast("long").alias("n_words"))
    before, used = centres, False
    for _ in range(MOST_ROUNDS):
        sizes, sums, changed = _round(points, centres, before)
        if used and changed * 1000 <= UNSETTLED * sizes.sum():
            break
        before, used = centres, bool(sizes.all())
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
        if not used:
            centres[sizes == 0] = _farthest(points, before, int((sizes == 0).sum()))

    def assign(batches):
        for batch in batches:
            yield pd.DataFrame({"word": batch["word"], "group": _squares(_points(batch), before).argmin(1)})

    grouped = points.mapInPandas(assign, "word string, group int").persist()
    groups = grouped.groupBy("group").agg(F.count("*").alias("n_words"), F.min("word").alias("first")).collect()
    numbered = sorted(groups, key=lambda r: (-r.n_words, r.first))
    names = vectors.sparkSession.createDataFrame([(r.group, n, r.n_words) for n, r in enumerate(numbered)], "group int, color int, n_words long")
    return vectors.select("word").join(grouped.join(F.broadcast(names), "group"), "word", "left").select("word", "color", "n_words")
