"""Articles as the mean of their words' vectors.

Articles are dealt into blocks. A word's vector is sent once to each block
that uses the word, however many of its tokens there are, and the block's word
counts are multiplied with these vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordspace.operators import similarity
from wordspace.operators.vectors import nonzero

ARTICLES_PER_BLOCK = 8192
# A block also holds about this many word counts, as they and their words' vectors are in memory together.
COUNTS_PER_BLOCK = 1 << 19
# Counts multiplied at once: each takes a vector of memory.
COUNTS_AT_ONCE = 65536


def _means(counts: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
    """Mean vector of each ``page_id`` in ``counts(page_id, word, n)``."""
    if counts.empty or vectors.empty:
        return pd.DataFrame({"page_id": pd.Series([], dtype="int64"), "vector": []})
    place = pd.Index(vectors["term"]).get_indexer(counts["word"])
    counts = counts.assign(place=place)[place >= 0].sort_values(["page_id", "word"])
    table = np.stack(vectors["vector"].to_numpy()).astype(np.float64)
    pages, page = np.unique(counts["page_id"].to_numpy(), return_inverse=True)
    n = counts["n"].to_numpy(dtype=np.float64)
    sums = np.zeros((len(pages), table.shape[1]))
    for start in range(0, len(n), COUNTS_AT_ONCE):
        part = slice(start, start + COUNTS_AT_ONCE)
        first = np.flatnonzero(np.diff(page[part], prepend=-1))
        sums[page[part][first]] += np.add.reduceat(table[counts["place"].to_numpy()[part]] * n[part, None], first)
    return pd.DataFrame({"page_id": pages, "vector": list(sums / np.bincount(page, n)[:, None])})


def mean_vectors(corpus: DataFrame, vectors: DataFrame) -> DataFrame:
    """``page_id, vector``: the mean of the vectors of all tokens, each occurrence counted.

    ``corpus`` holds ``page_id, tokens``, ``vectors`` ``word, vector``.
    Tokens without a vector are skipped; articles without any other have no row.
    """
    counts = corpus.select("page_id", F.explode("tokens").alias("word")).groupBy("page_id", "word").agg(F.count("*").alias("n")).persist()
    n_counts, n_articles = counts.agg(F.count("*"), F.countDistinct("page_id")).first()
    blocks = max(n_counts // COUNTS_PER_BLOCK, n_articles // ARTICLES_PER_BLOCK) + 1
    counts = counts.withColumn("block", F.pmod(F.xxhash64("page_id"), F.lit(blocks)).cast("int"))
    used = counts.select(F.col("block").alias("of"), F.col("word").alias("term")).distinct().join(
        vectors.select(F.col("word").alias("term"), "vector"), "term")
    return counts.groupBy("block").cogroup(used.groupBy("of")).applyInPandas(_means, "page_id long, vector array<double>")


def related_articles(corpus: DataFrame, vectors: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` articles whose mean vectors are closest by cosine: ``page_id,
    rank, related_page_id, similarity``; ties go to the smaller id."""
    # The search breaks ties by a text key, so ids become text of the same order.
    least = F.lit(str(1 << 63)).cast("decimal(20,0)")
    key = F.lpad((F.col("page_id").cast("decimal(20,0)") + least).cast("decimal(20,0)").cast("string"), 20, "0")
    articles = mean_vectors(corpus, vectors).where(nonzero(F.col("vector"))).withColumn("key", key).persist()
    queries = articles.select(F.col("page_id").alias("_q"), F.col("vector").alias("_qv"), F.array("key").alias("_x"))
    best = similarity.top_k(queries, similarity.word_table(articles, "key"), n)
    return best.select(F.col("_q").alias("page_id"), "rank", (F.col("_c").cast("decimal(20,0)") - least).cast("long").alias("related_page_id"),
                       F.col("score").alias("similarity"))
