"""Compare two exports of word vectors by each word's neighbourhood.

Retraining turns the axes of the vector space, so elements can't be compared
between exports. Similarities within each can.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordspace.operators import similarity
from wordspace.operators.layout import dense_ids
from wordspace.operators.vectors import nonzero, to_double


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0).cast("double"), lambda s, x: s + x)


def _neighbours(vectors: DataFrame, n: int) -> DataFrame:
    """``word, other, rank``: each word's ``n`` most similar others."""
    queries = vectors.select(F.col("word").alias("_q"), F.col("vector").alias("_qv"), F.array("word").alias("_x"))
    return similarity.top_k(queries, similarity.word_table(vectors), n).select(
        F.col("_q").alias("word"), F.col("_c").alias("other"), "rank")


def neighbourhood_drift(old: DataFrame, new: DataFrame, n: int = 5) -> DataFrame:
    """How much each word's nearest neighbours changed from ``old`` to ``new``.

    Both hold ``word, vector``, a row for each word; compared are words with a
    non-zero vector in both.  Returns ``rank, word, drift, n_kept, lost,
    gained``: ``drift`` is 1 minus the cosine between the word's similarities,
    in either export, to all its ``n`` old and ``n`` new neighbours.

    A word's pairs carry the vectors of both words, ``2 n`` rows a word at
    most; all other pairs only meet in the blocks of the neighbour search.
    """
    def live(vectors: DataFrame, name: str) -> DataFrame:
        return vectors.where(nonzero(F.col("vector"))).select("word", to_double(F.col("vector")).alias(name))

    both = live(old, "old").join(live(new, "new"), "word").persist()
    pairs = _neighbours(both.select("word", F.col("old").alias("vector")), n).join(
        _neighbours(both.select("word", F.col("new").alias("vector")), n).withColumnRenamed("rank", "new_rank"),
        ["word", "other"], "full").withColumnRenamed("rank", "old_rank")
    others = both.select(F.col("word").alias("other"), F.col("old").alias("other_old"), F.col("new").alias("other_new"))

    def cosine(name: str) -> Column:
        a, b = F.col(name), F.col(f"other_{name}")
        return F.round(_dot(a, b) / F.sqrt(_dot(a, a)) / F.sqrt(_dot(b, b)), 6)

    scored = pairs.join(others, "other").join(both, "word").select("word", "other", "old_rank", "new_rank", cosine("old").alias("a"), cosine("new").alias("b"))

    def only(rank: str, absent: str) -> Column:
        listed = F.collect_list(F.when(F.col(absent).isNull(), F.struct(F.col(rank).alias("rank"), F.col("other").alias("other"))))
        return F.sort_array(listed)["other"]

    length = F.sqrt(F.sum(F.col("a") * F.col("a"))) * F.sqrt(F.sum(F.col("b") * F.col("b")))
    found = scored.groupBy("word").agg(
        F.round(1 - F.try_divide(F.sum(F.col("a") * F.col("b")), length), 6).alias("drift"),
        F.count_if(F.col("old_rank").isNotNull() & F.col("new_rank").isNotNull()).cast("int").alias("n_kept"),
        only("old_rank", "new_rank").alias("lost"), only("new_rank", "old_rank").alias("gained"))
    # A single compared word has no neighbours, but a row.
    none = F.array().cast("array<string>")
    rows = both.select("word").join(found, "word", "left").withColumn("drift", F.col("drift") + 0.0).select(
        F.struct(F.col("drift").isNull(), 0.0 - F.col("drift"), "word").alias("place"), "word", "drift",
        F.coalesce("n_kept", F.lit(0)).alias("n_kept"), F.coalesce("lost", none).alias("lost"), F.coalesce("gained", none).alias("gained"))
    return dense_ids(rows, "place").select((F.col("id") + 1).alias("rank"), "word", "drift", "n_kept", "lost", "gained")
