"""Approximate jobs for vocabularies and corpora too large for exact passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordspace.operators import approx, corpus, similarity, tsne
from wordspace.operators.vectors import nonzero, served_vectors
from wordspace.plans.corpora import training_corpus
from wordspace.sources.tables import read_table


def approx_synonyms(spark: SparkSession, tables_dir: str, n: int = 5, n_probe: int = 8) -> DataFrame:
    """Approximate five nearest neighbours of every served word (exact scores)."""
    live = served_vectors(read_table(spark, tables_dir, "word_vectors")).where(nonzero(F.col("vector"))).persist()
    q = live.select(F.col("word").alias("_q"), F.col("vector").cast("array<double>").alias("_qv"),
                    F.array("word").alias("_x"))
    best = approx.approx_top_k(q, similarity.word_table(live), n, similarity.COSINE, n_probe=n_probe)
    return best.select(F.col("_q").alias("query_word"), F.col("rank").cast("int"),
                       F.col("_c").alias("word"), F.round("score", 6).alias("similarity"))


def approx_knn_graph(spark: SparkSession, tables_dir: str, perplexity: float = tsne.PERPLEXITY,
                     n_probe: int = 16) -> DataFrame:
    """Approximate t-SNE neighbour graph with exact distances."""
    points = served_vectors(read_table(spark, tables_dir, "word_vectors")).persist()
    k = tsne.neighbours_k(points.count(), perplexity)
    q = points.select(F.col("word").alias("_q"), F.col("vector").cast("array<double>").alias("_qv"),
                      F.array("word").alias("_x"))
    best = approx.approx_top_k(q, similarity.word_table(points), k, similarity.DIST2, n_probe=n_probe)
    return best.select(F.col("_q").alias("src"), F.col("rank").cast("int"),
                       F.col("_c").alias("dst"), F.col("score").alias("dist2"))


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tokens of the training corpus per origin and overall."""
    toks = corpus.tokenized(training_corpus(spark, tables_dir), ["origin", "doc_id"])
    est = approx.approx_distinct_words(toks, "origin", ["wiki", "crawl"])
    return est


def approx_frequent_words(spark: SparkSession, tables_dir: str,
                          min_count: int = corpus.MIN_COUNT) -> DataFrame:
    """Words of the training corpus seen at least ``min_count`` times, estimated."""
    # The sketch pass and the estimate pass both read the tokens: keep them
    # instead of tokenizing twice (lost blocks are recomputed from lineage).
    toks = corpus.tokenized(training_corpus(spark, tables_dir), ["origin", "doc_id"]).persist()
    return approx.frequent_words(toks, min_count)
