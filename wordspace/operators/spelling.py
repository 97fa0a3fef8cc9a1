"""Words that are close in spelling, found without comparing all pairs.

Words within `d` edits of each other become equal once up to `d` characters
are deleted from each. That also holds for their beginnings alone, so every
word is listed under what deletions leave of its first characters, and only
words that share such a remainder are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Characters of a word that deletions are tried on: at most 79 remainders for
# two deletions, however long the word is.
BEGINNING = 12


def _one_less(word: Column) -> Column:
    """The word without each of its characters in turn."""
    places = F.sequence(F.lit(1), F.char_length(word))
    shorter = F.transform(places, lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.char_length(word))))
    return F.when(F.char_length(word) > 0, shorter).otherwise(F.array().cast("array<string>"))


def remainders(word: Column, distance: int) -> Column:
    """All strings that up to ``distance`` deletions leave of a word's beginning."""
    latest = F.array(F.substring(word, F.lit(1), F.lit(BEGINNING)))
    found = latest
    for _ in range(distance):
        latest = F.array_distinct(F.flatten(F.transform(latest, _one_less)))
        found = F.concat(found, latest)
    return F.array_distinct(found)


def close_words(words: DataFrame, candidates: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs ``word, candidate, distance`` at most ``distance`` edits apart.

    An edit inserts, deletes or replaces one character (code point).  Both
    tables have a column ``word``; null words have no partners, repeated ones
    count once.  Candidates of very common beginnings are spread by the length
    of the word, which differs by ``distance`` at most.  A word is listed up to
    some hundred times, so even a small table must not be broadcast here.
    """
    def listed(df: DataFrame, name: str) -> DataFrame:
        rows = df.where("word is not null").select("word").distinct()
        return rows.select(F.col("word").alias(name), F.char_length("word").alias(f"{name}_length"),
                           F.explode(remainders(F.col("word"), distance)).alias("rest")).withColumn("rest", F.xxhash64("rest"))

    lengths = F.sequence(F.col("word_length") - distance, F.col("word_length") + distance)
    asked = listed(words, "word").withColumn("candidate_length", F.explode(lengths))
    pairs = asked.hint("merge").join(listed(candidates, "candidate"), ["rest", "candidate_length"]).select("word", "candidate")
    edits = F.levenshtein("word", "candidate", distance)
    return pairs.withColumn("distance", edits).where("distance >= 0").distinct()


def suggestions(words: DataFrame, candidates: DataFrame, distance: int = 2, n: int = 5) -> DataFrame:
    """The ``n`` best ``candidates(word, n_requests)`` for each word.

    Closest first, then the most requested, then in order of the alphabet:
    ``word, rank, suggestion, distance, n_requests``.  A word without any
    close candidate has no row.
    """
    close = close_words(words, candidates, distance).join(candidates.toDF("candidate", "n_requests"), "candidate")
    best = Window.partitionBy("word").orderBy("distance", F.desc("n_requests"), "candidate")
    return close.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        "word", "rank", F.col("candidate").alias("suggestion"), "distance", "n_requests")
