"""Serving jobs: validate and publish exported vectors, export and cache."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordspace.functions.times import utc_date
from wordspace.operators import vectors as V
from wordspace.session import cut_lineage, new_work_dir
from wordspace.sources import store, vectors_csv
from wordspace.sources.tables import read_table


def publish_batch(spark: SparkSession, exports: DataFrame, store_dir: str) -> DataFrame:
    """Merge one batch of exported vectors into the served table.

    Invalid rows are quarantined under ``store_dir/quarantine`` with their
    reason (merged by ``vec_id``, so reruns add nothing); valid rows are
    upserted into ``store_dir/served`` by word, latest ``exported_at`` then
    greatest ``vec_id`` winning.  Returns the new served table.
    """
    marked = V.with_reason(exports.select("vec_id", "word", "vector", "exported_at"))
    marked = cut_lineage(marked)
    bad = marked.where(F.col("reason").isNotNull()).select("vec_id", "word", "reason")
    store.VersionedTable(spark, f"{store_dir}/quarantine", buckets=4).upsert(bad, "vec_id", ["reason"])
    valid = V.latest_per_word(marked.where(F.col("reason").isNull()).select(
        "word", "vec_id", "vector", "exported_at"))
    served = store.VersionedTable(spark, f"{store_dir}/served").upsert(valid, "word", ["exported_at", "vec_id"])
    return valid if served is None else served


def publish_vectors(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Publish the exported vectors of ``word_vectors`` into a served table."""
    store_dir = store_dir or new_work_dir(spark, "served")
    return publish_batch(spark, read_table(spark, tables_dir, "word_vectors"), store_dir).select(
        "word", "vec_id", "vector", "exported_at")


def unique_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last export of every word, unvalidated."""
    return V.unique_vectors(read_table(spark, tables_dir, "word_vectors"))


def vectors_csv_write(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the served vectors as CSV and read the file back."""
    out_dir = out_dir or new_work_dir(spark, "vectors-csv")
    served = V.served_vectors(read_table(spark, tables_dir, "word_vectors"))
    vectors_csv.write_vectors_csv(served.select("word", "vector"), out_dir, V.DIMENSIONS)
    rows, _ = vectors_csv.read_vectors_csv(spark, out_dir)
    return rows


def load_or_compute(spark: SparkSession, tables_dir: str, cache_dir: str | None = None) -> DataFrame:
    """Vector norms of the served table, computed once per input and reused.

    Returns ``word, norm, reused``: the second call on the same input finds
    the stored result.
    """
    cache_dir = cache_dir or new_work_dir(spark, "cache")
    served = V.served_vectors(read_table(spark, tables_dir, "word_vectors")).select("word", "vector")

    def norms(df: DataFrame) -> DataFrame:
        sq = F.aggregate(F.col("vector").cast("array<double>"), F.lit(0.0), lambda a, x: a + x * x)
        return df.select("word", F.sqrt(sq).alias("norm"))

    params = {"job": "norms", "version": 1}
    store.load_or_compute(served, params, cache_dir, norms)
    result, reused = store.load_or_compute(served, params, cache_dir, norms)
    return result.withColumn("reused", F.lit(reused))


def vector_export_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported vector rows per UTC day: how many are valid and how many fail
    each check, to catch a broken export before it is published."""
    marked = V.with_reason(read_table(spark, tables_dir, "word_vectors"))
    counts = [F.count_if(F.col("reason") == r).alias(f"n_{r}") for r in V.REASONS]
    return marked.groupBy(utc_date(F.col("exported_at")).alias("day")).agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("reason").isNull()).alias("n_valid"), *counts)
