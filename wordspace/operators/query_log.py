"""Similarity requests as tables: parse, check, compose, rank, report.

A request expression such as ``king - man + woman`` is parsed with the
service's rule: the first word of every ``+`` piece is positive, the first
word of every ``-`` piece but the first is negative; a piece without a word
makes the request malformed.  All later steps work per distinct expression,
so a popular request is parsed, composed and ranked once however often it
was asked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordspace.operators import similarity
from wordspace.operators.vectors import nonzero

# A word of a request: a run of Unicode letters, digits, underscores and
# apostrophes.
WORD_RUN = "[\\p{L}\\p{N}_']+"

# Elements of a composed vector that are tested before the whole one.
TESTED_ELEMENTS = 4


def _first_words(expr: Column, separator: str) -> Column:
    pieces = F.split(expr, separator, -1)
    return F.transform(pieces, lambda p: F.lower(F.regexp_extract(p, WORD_RUN, 0)))


def parse_expressions(exprs: DataFrame) -> DataFrame:
    """Parse a column ``expr`` into ``positive``/``negative`` word arrays.

    Adds ``empty`` (null or ``''``), ``malformed`` and the two arrays (null
    unless the expression parses).
    """
    pos = _first_words(F.col("expr"), "\\+")
    neg = _first_words(F.col("expr"), "-")
    is_empty = F.col("expr").isNull() | (F.col("expr") == "")
    bad = F.exists(pos, lambda w: w == "") | F.exists(neg, lambda w: w == "")
    return (exprs
            .withColumn("empty", is_empty)
            .withColumn("malformed", ~is_empty & bad)
            .withColumn("positive", F.when(~is_empty & ~bad, pos))
            .withColumn("negative", F.when(~is_empty & ~bad,
                                           F.slice(neg, 2, F.size(neg) - 1))))


def _signed_term_array(positive: str = "positive", negative: str = "negative"):
    """All terms of a parsed expression as one array of ``(sign, pos, word)``."""
    def signed(col: str, sign: int):
        return F.transform(col, lambda w, i: F.struct(F.lit(sign).alias("sign"), i.alias("pos"), w.alias("word")))
    return F.concat(signed(positive, 1), signed(negative, -1))


def expression_terms(parsed: DataFrame, key: str = "expr") -> DataFrame:
    """One row per term: ``key, sign, pos, word`` (one explode, no union)."""
    return parsed.select(key, F.explode(_signed_term_array()).alias("t")).select(
        key, "t.sign", "t.pos", "t.word")


def distinct_requests(word_queries: DataFrame) -> DataFrame:
    """One row per ``query_id`` (rows repeated under an id are copies)."""
    return word_queries.dropDuplicates(["query_id"])


def query_terms(word_queries: DataFrame) -> DataFrame:
    """Signed, lower-cased terms of every request: ``query_id, sign, pos, word``."""
    req = distinct_requests(word_queries.select("query_id", "expr"))
    return expression_terms(parse_expressions(req), "query_id")


def requests_per_expression(word_queries: DataFrame) -> DataFrame:
    """Parsed expressions with their distinct words and number of requests: ``expr, words, n``."""
    asked = distinct_requests(word_queries.select("query_id", "expr")).groupBy("expr").agg(F.count("*").alias("n"))
    words = F.array_distinct(F.concat("positive", "negative")).alias("words")
    return parse_expressions(asked).where("positive is not null").select("expr", words, "n")


def requests_per_word(word_queries: DataFrame) -> DataFrame:
    """How many requests name each word: ``word, n_requests``.

    Requests are counted per expression first, so each expression is parsed once.
    """
    return (requests_per_expression(word_queries).select(F.explode("words").alias("word"), "n")
            .groupBy("word").agg(F.sum("n").alias("n_requests")))


def _signed_terms(v: str = "vector") -> Column:
    """Terms of a group as a sorted array: positives by pos, then negatives."""
    return F.sort_array(F.collect_list(F.struct(
        (-F.col("sign")).alias("o"), F.col("pos"), F.col("sign"),
        F.col(v).alias("v"))))


def _fold(t: Column) -> Column:
    """Sum of positive vectors minus sum of negative ones, in double.

    Vectors come as they are stored, so no wider copies are shuffled.
    """
    dim = F.size(t[0]["v"])
    zeros = F.array_repeat(F.lit(0.0).cast("double"), dim)

    def signed_sum(sign: int) -> Column:
        part = F.filter(t, lambda x: x["sign"] == sign)
        return F.aggregate(part, zeros, lambda acc, x: F.zip_with(acc, x["v"], lambda a, b: a + b))

    return F.zip_with(signed_sum(1), signed_sum(-1), lambda a, b: a - b)


def compose(term_vecs: DataFrame, key: str) -> DataFrame:
    """Sum of positive vectors minus sum of negative ones, in double.

    Grouping is by ``key`` (an expression or a request), so a group holds the
    terms of one expression only.  Returns ``key, qvec, n_terms``.
    """
    grouped = term_vecs.groupBy(key).agg(_signed_terms().alias("t"),
                                         F.count("*").cast("int").alias("n_terms"))
    return grouped.select(key, _fold(F.col("t")).alias("qvec"), "n_terms")


def nearest_words(composed: DataFrame, served: DataFrame, n: int = 5,
                  exclude: str = "single") -> DataFrame:
    """Top ``n`` served words by cosine for every composed expression.

    ``exclude="single"`` drops the word of one-term expressions (the
    service's rule); ``"all"`` drops every word named in the expression.
    Candidates with zero vectors are never scored.  Returns ``expr, rank,
    word, similarity``.
    """
    if exclude == "all":
        excl = F.col("words")
    else:
        excl = F.when(F.col("n_terms") == 1, F.col("words")).otherwise(F.array().cast("array<string>"))
    q = composed.select(F.col("expr").alias("_q"), F.col("qvec").alias("_qv"), excl.alias("_x"))
    c = similarity.word_table(served.where(nonzero(F.col("vector"))))
    best = similarity.top_k(q, c, n)
    return best.select(F.col("_q").alias("expr"), F.col("rank").cast("int"),
                       F.col("_c").alias("word"), F.round("score", 6).alias("similarity"))


def answer_table(table: DataFrame, served: DataFrame, n: int = 5, exclude: str = "single") -> DataFrame:
    """Add the nearest words to an :func:`expression_table`, which is read
    more than once: ``expr, status, message, n_terms, neighbors`` (an array of
    rank, word and similarity; null unless the status is ok and words are left
    to rank)."""
    best = nearest_words(table.where(F.col("status") == "ok"), served, n, exclude)
    neighbors = best.groupBy("expr").agg(
        F.sort_array(F.collect_list(F.struct("rank", "word", "similarity"))).alias("neighbors"))
    # A broadcast may wait for minutes only, which the search can exceed.
    return table.select("expr", "status", "message", "n_terms").join(neighbors.hint("merge"), "expr", "left")


def answer_rows(answered: DataFrame, key: str) -> DataFrame:
    """Spread ``neighbors`` over rows: one for each rank of an ok answer, one
    with null rank for any other; an ok answer without neighbors gives none."""
    shown = answered.where((F.col("status") != "ok") | F.col("neighbors").isNotNull())
    return shown.select(key, "status", "message", F.explode_outer("neighbors").alias("b")).select(
        key, "status", "message", "b.rank", "b.word", "b.similarity")
