"""Dense regions of a word map, and the words that name them.

Every cell of a grid points to the fullest cell around it; following the
pointers uphill leads to a peak. The pointers are followed by doubling: each
step replaces a cell's pointer with its pointer's pointer, so a path of any
length is walked in a logarithmic number of steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordspace.operators.layout import GRID, cell, density_grid
from wordspace.session import cut_lineage


def density_regions(grid: DataFrame) -> DataFrame:
    """The peak that each cell of ``grid(cx, cy, n_words)`` leads to: ``cx, cy, peak``.

    A cell points to the fullest among itself and its eight neighbours, ties
    by the least ``cx``, then ``cy``; ``peak`` holds ``cx, cy``.  The table
    has a row for each cell, so its size doesn't depend on the words.
    """
    around = F.array(F.lit(-1), F.lit(0), F.lit(1))
    offers = grid.select("cx", "cy", "n_words", F.explode(around).alias("dx")).select("*", F.explode(around).alias("dy"))
    offers = offers.groupBy((F.col("cx") + F.col("dx")).alias("x"), (F.col("cy") + F.col("dy")).alias("y")).agg(
        F.min(F.struct(-F.col("n_words"), F.col("cx").alias("cx"), F.col("cy").alias("cy"))).alias("best"),
        F.max((F.col("dx") == 0) & (F.col("dy") == 0)).alias("used"))
    cells = cut_lineage(offers.where("used").select(F.struct(F.col("x").alias("cx"), F.col("y").alias("cy")).alias("cell"),
                                                    F.struct("best.cx", "best.cy").alias("peak")))
    while True:
        further = cells.select(F.col("cell").alias("peak"), F.col("peak").alias("next"))
        moved = cut_lineage(cells.join(further, "peak").select("cell", F.col("next").alias("peak"), (F.col("next") != F.col("peak")).alias("moved")))
        if moved.where("moved").isEmpty():
            return moved.select("cell.cx", "cell.cy", "peak")
        cells = moved.drop("moved")


def region_labels(normalized: DataFrame, occurrences: DataFrame, n: int = 3, cells: int = GRID) -> DataFrame:
    """The ``n`` most frequent words of every dense region of a map.

    ``normalized`` holds ``word, nx, ny`` in the unit square, ``occurrences``
    ``word, n``.  A region is dense if its peak holds more words than used
    cells do on average.  Returns ``peak_cx, peak_cy, rank, word,
    n_occurrences, n_words, x, y``; ``x`` and ``y`` are the mean position of
    the region's words.
    """
    grid = density_grid(normalized, cells).persist()
    average = grid.agg(F.avg("n_words")).first()[0] or 0.0
    dense = grid.where(F.col("n_words") > average).select(F.struct("cx", "cy").alias("peak"))
    regions = F.broadcast(density_regions(grid).join(dense, "peak"))  # cells ** 2 rows at most
    words = normalized.select("word", "nx", "ny", cell("nx", cells).alias("cx"), cell("ny", cells).alias("cy")).join(regions, ["cx", "cy"])
    sizes = words.groupBy("peak").agg(F.count("*").alias("n_words"), F.avg("nx").alias("x"), F.avg("ny").alias("y"))
    counted = words.select("peak", "word").join(occurrences, "word", "left").select("peak", "word", F.coalesce("n", F.lit(0)).alias("n_occurrences"))
    first = Window.partitionBy("peak").orderBy(F.desc("n_occurrences"), "word")
    return (counted.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= n).join(sizes, "peak")
            .select(F.col("peak.cx").alias("peak_cx"), F.col("peak.cy").alias("peak_cy"), "rank", "word", "n_occurrences", "n_words", "x", "y"))
