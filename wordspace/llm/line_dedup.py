"""Remove passages that repeat across or within documents, by lines and sentences.

Lines, and the sentences within them, are normalised and hashed, digests are
grouped over all documents, and the occurrence with the smallest (doc_id,
line, sentence) stays. Only digests and positions are shuffled for the
search; a digest that is very common is combined before the shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordspace.llm.columns import once
from wordspace.sources.tables import read_table

#: Where a line is cut into sentences: after a closing mark and before a space, or after
#: a full-width mark. Java and Python read it alike.
SENTENCE_END = r"""(?:(?<=[.!?…])|(?<=[.!?…]["'”’»)\]]))(?=[ \t])|(?<=[。！？])"""
#: Repeated lines and sentences go only where they stand in a row with at least this many words,
#: so that greetings, headings and other short formulas stay where they belong.
MIN_WORDS = 20


def normalised(line: Column) -> Column:
    """Lower case, with every run of characters other than letters, marks and digits as one space."""
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{M}\p{N}]+", " "))


def repeated_units(documents: DataFrame) -> DataFrame:
    """Each line or sentence that occurred before, as (doc_id, line, part, words).

    Lines count from 0. Part 0 is the whole line, and part n its nth sentence;
    a line with words in only one sentence has just part 0.
    """
    lines = (documents.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "raw"))
             .select("doc_id", "line", once(F.transform(F.split("raw", SENTENCE_END), normalised)).alias("sentences"))
             .select("*", once(F.filter("sentences", lambda s: s != "")).alias("filled")).where(F.size("filled") > 0))
    whole = F.array(F.array_join("filled", " "))
    units = (lines.select("doc_id", "line", F.posexplode(F.when(F.size("filled") > 1, F.concat(whole, "sentences")).otherwise(whole)).alias("part", "unit"))
             .where("unit != ''")
             .select("doc_id", "line", "part", F.xxhash64("unit").alias("digest"), F.hash("unit").alias("check"),
                     (F.length("unit") - F.length(F.replace("unit", F.lit(" "))) + 1).alias("words")))
    place = F.struct("doc_id", "line", "part")
    first = (units.groupBy("digest", "check").agg(F.min(place).alias("first"), F.max("words").alias("words"), F.count("*").alias("times"))
             .where("times > 1").drop("times"))
    # `words` makes the join deal both sides anew, so that Spark can split the rows of a very common unit.
    return units.join(first, ["digest", "check", "words"]).where(place > F.col("first")).select("doc_id", "line", "part", "words")


def line_parts(text: str, words: dict[tuple[int, int], int]) -> Iterator[tuple[int, str, int]]:
    """A text's lines, or their sentences where the line as a whole is new: start, characters and repeated words."""
    at = 0
    for line, raw in enumerate(text.split("\n")):
        if (line, 0) in words:
            yield at, raw, words[line, 0]
        else:
            start = at
            for part, piece in enumerate(re.split(SENTENCE_END, raw), 1):
                yield start, piece, words.get((line, part), 0)
                start += len(piece)
        at += len(raw) + 1


def without_units(texts: pd.Series, repeated: pd.Series, min_words: int) -> pd.DataFrame:
    """Cut runs of repeated lines and sentences out of texts, and say which characters of the input they were."""
    kept, spans = [], []
    for text, units in zip(texts, repeated, strict=True):
        if text is None or units is None:
            kept.append(text)
            spans.append([])
            continue
        runs, run = [], []
        for part in line_parts(text, {(x["line"], x["part"]): x["words"] for x in units}):
            if part[2] or run and not part[1].strip():
                run.append(part)
            elif run:
                runs.append(run)
                run = []
        cut = []
        for run in [*runs, run]:
            while run and not run[-1][2]:
                run.pop()
            if run and sum(n for _, _, n in run) >= min_words:
                cut.append({"start": run[0][0], "end": run[-1][0] + len(run[-1][1])})
        kept.append(_outside(text, cut))
        spans.append(cut)
    return pd.DataFrame({"text": kept, "removed": spans})


def _outside(text: str, cut: list[dict]) -> str:
    """The characters outside the cuts; whole lines go with one line end, and parts of different lines stay apart."""
    parts, at = [], 0
    for start, end in ((c["start"], c["end"]) for c in cut):
        from_start, to_end = start == 0 or text[start - 1] == "\n", end == len(text) or text[end] == "\n"
        if from_start and to_end:
            start, after = (start, end + 1) if end < len(text) else (max(at, start - 1), end)
        else:
            after = end
        parts.append(text[at:start])
        if not from_start and not to_end and "\n" in text[start:end]:
            parts.append("\n")
        at = after
    return "".join([*parts, text[at:]])


def without_repeats(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Documents without the passages that an earlier document, or an earlier line, already has.

    Takes columns doc_id and text and keeps all others. A passage is a run of
    consecutive lines or sentences that each occurred before, as a line or
    within one, with `min_words` words or more in all; blank lines within it go
    with it. They are compared in lower case and without punctuation. The text
    loses its passages, and the column `removed` lists their start and end in
    characters of the input text. Texts that are null or have no such passage
    stay as they are, a text of nothing else becomes empty, and no row goes. Rows without id neither lose text nor
    count as earlier; rows with equal ids count as one document.
    """
    @F.pandas_udf("text string, removed array<struct<start:int,end:int>>")
    def cut(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        return without_units(texts, repeated, min_words)

    texts = documents.withColumn("text", F.col("text").cast("string"))
    units = (repeated_units(texts).groupBy("doc_id").agg(F.collect_set(F.struct("line", "part", "words")).alias("_repeated"), F.sum("words").alias("_words"))
             .where(F.col("_words") >= min_words).drop("_words").withColumnRenamed("doc_id", "_id"))
    joined = texts.join(units, F.col("doc_id") == F.col("_id"), "left").withColumn("_cut", cut("text", "_repeated"))
    return joined.select(*[F.col("_cut.text").alias("text") if c == "text" else F.col(c) for c in documents.columns if c != "removed"],
                         F.col("_cut.removed").alias("removed"))


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table `documents` without repeated passages, with the removed spans."""
    return without_repeats(read_table(spark, tables_dir, "documents")).select("doc_id", "text", "removed", F.size("removed").alias("n_removed"))


def drop_repeated_passages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Take repeated passages out of the texts; no document goes."""
    return (without_repeats(documents)
            .withColumns({"n_chars": F.length("text").cast(documents.schema["n_chars"].dataType)} if "n_chars" in documents.columns else {})
            .select(documents.columns))
