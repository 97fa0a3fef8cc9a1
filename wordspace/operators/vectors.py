"""Validation, de-duplication and packing of exported word vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Width of the exported vectors.
DIMENSIONS = 100

# Quarantine reasons, in the order they are tested.
REASONS = ["null_word", "null_vector", "wrong_length", "null_element", "nan_element"]


def invalid_reason(word: Column, vector: Column, dim: int = DIMENSIONS) -> Column:
    """The first failing check of a vector row, or null for a valid row."""
    return (F.when(word.isNull(), F.lit("null_word"))
            .when(vector.isNull(), F.lit("null_vector"))
            .when(F.size(vector) != dim, F.lit("wrong_length"))
            .when(F.exists(vector, lambda x: x.isNull()), F.lit("null_element"))
            .when(F.exists(vector, lambda x: F.isnan(x)), F.lit("nan_element")))


def with_reason(vectors: DataFrame, dim: int = DIMENSIONS) -> DataFrame:
    """Add ``reason``: why the row is invalid, null when it is valid."""
    return vectors.withColumn("reason", invalid_reason(F.col("word"), F.col("vector"), dim))


def quarantined(vectors: DataFrame, dim: int = DIMENSIONS) -> DataFrame:
    """Invalid rows with the first failing reason: ``(vec_id, word, reason)``."""
    return (with_reason(vectors, dim).where(F.col("reason").isNotNull())
            .select("vec_id", "word", "reason"))


def latest_per_word(vectors: DataFrame) -> DataFrame:
    """One row per non-null word: the greatest ``exported_at``, ties by the
    greatest ``vec_id``.

    ``max_by`` aggregates partially before the shuffle, so a word exported
    many times costs one row per map task, not one row per export.
    """
    order = F.struct("exported_at", "vec_id")
    latest = F.max_by(F.struct("vec_id", "vector", "exported_at"), order)
    return (vectors.where(F.col("word").isNotNull())
            .groupBy("word").agg(latest.alias("r"))
            .select("word", "r.vec_id", "r.vector", "r.exported_at"))


def served_vectors(word_vectors: DataFrame, dim: int = DIMENSIONS) -> DataFrame:
    """The served table: latest valid vector per word.

    Columns ``word, vec_id, vector, exported_at``.  All-zero vectors are
    valid; the empty string is a word like any other.
    """
    valid = with_reason(word_vectors, dim).where(F.col("reason").isNull())
    return latest_per_word(valid.select("word", "vec_id", "vector", "exported_at"))


def unique_vectors(word_vectors: DataFrame) -> DataFrame:
    """The last export of every word, copied as is (even when malformed)."""
    return latest_per_word(word_vectors.select("word", "vec_id", "vector", "exported_at"))


def pack_vectors(wide: DataFrame, dim: int, key_cols: list[str]) -> DataFrame:
    """Pack numbered numeric columns ``0 .. dim-1`` into ``vector array<float>``.

    Rows with a null or NaN element are rejected.  The other columns named in
    ``key_cols`` are kept in front.
    """
    elems = [F.col(f"`{i}`").cast("double") for i in range(dim)]
    ok = F.lit(True)
    for e in elems:
        ok = ok & e.isNotNull() & ~F.isnan(e)
    return (wide.where(ok)
            .select(*key_cols, F.array(*[e.cast("float") for e in elems]).alias("vector")))


def nonzero(vector: Column) -> Column:
    """True when some element differs from zero."""
    return F.exists(vector, lambda x: x != 0)


def to_double(vector: Column) -> Column:
    """The vector as ``array<double>``."""
    return vector.cast("array<double>")
