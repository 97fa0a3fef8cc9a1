"""Toxicity scores from a weighted lexicon that is learned from labels.

Texts are folded first: look-alike letters of other scripts, accents and
digits that stand for letters become plain letters, so that disguised words
match. The lexicon holds words and word beginnings that are much commoner in
toxic texts; one Aho-Corasick pass finds them all in a text of any length.
Hits within exception phrases don't count. A logistic curve turns the summed
weights, in all and per word, into a score.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordspace.sources.tables import read_table

#: Labelled texts that the lexicon and the curve are learned from, at most.
TRAINING_TEXTS = 20_000
#: A lexicon entry's share of toxic texts is surely this many times its share of
#: the others: the lower confidence bound of the ratio is taken, `DEVIATIONS`
#: standard deviations below it. Where too few labels let no term pass, the next ratio counts.
MIN_RATIOS, DEVIATIONS = (5, 3, 2), 1.64
LEXICON_SIZE = 20_000
STEM_LETTERS = range(4, 9)
THRESHOLD = 0.7

#: Digits and signs written for letters.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
#: Cyrillic and Greek letters that look like the Latin letters below them.
LOOKALIKES = ("абвеёзікмнорстухуџѕјһԁԛԝαβγειικνορτυχω",
              "abbeeeikmhopctyxyusjhdqwabyeiikvoptuxw")


def folding() -> dict[int, str | None]:
    """Characters and what they count as; `l` counts as `i`, since 1 stands for both."""
    table: dict[int, str | None] = {c: " " for c in [*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0xC0), *range(0x2000, 0x2070), 0x3000]}
    table |= {c: None for c in [0xAD, *range(0x200B, 0x2010), 0x2060, 0xFEFF, *range(0x300, 0x370)]}
    table |= {0xFEE0 + c: chr(c) for c in range(0x61, 0x7B)}
    for c in range(0xC0, 0x250):
        plain = unicodedata.normalize("NFD", chr(c))[0]
        if plain != chr(c):
            table[c] = plain
    table |= {ord(a): b for a, b in zip(*LOOKALIKES, strict=True)}
    table |= {ord(a): b for a, b in DIGITS.items()}
    return {c: "i" if to == "l" else to for c, to in (table | {ord("l"): "l"}).items()}


def fold(text: str | None, table: dict[int, str | None]) -> str:
    return f" {(text or '').lower().translate(table)} "


def candidate_terms(text: str) -> set[str]:
    """The whole words of a folded text, as ' word ', and their beginnings, as ' beg'."""
    words = set(text.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEM_LETTERS if n <= len(w)}


def choose_lexicon(counts: Iterable[tuple[str, int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Weights (log of the ratio of shares) of the shortest terms that tell toxic texts."""
    weights = {term: math.log((t + 0.5) * (clean + 1) / ((c + 0.5) * (toxic + 1))) for term, t, c in counts}
    return {term: w for term, w in weights.items() if not any(term[:n] in weights for n in range(2, len(term)))}


def build_matcher(lexicon: dict[str, float], exceptions: Iterable[str]) -> ahocorasick.Automaton:
    matcher = ahocorasick.Automaton()
    for term, weight in lexicon.items():
        matcher.add_word(term, (len(term), weight))
    for phrase in exceptions:
        matcher.add_word(phrase, (len(phrase), None))
    if len(matcher):
        matcher.make_automaton()
    return matcher


def hits(text: str, matcher: ahocorasick.Automaton) -> list[tuple[int, int, float]]:
    """Start, end and weight of each lexicon hit outside exception phrases."""
    if not len(matcher):
        return []
    found = [(end + 1 - size, end + 1, weight) for end, (size, weight) in matcher.iter(text)]
    excused = [(a, b) for a, b, weight in found if weight is None]
    return [(a, b, w) for a, b, w in found if w is not None and not any(x <= a and b <= y for x, y in excused)]


def phrases_around(text: str, found: list[tuple[int, int, float]]) -> Iterator[str]:
    """Each hit's word with the word before it, and with the word after it."""
    for start, _, _ in found:
        end = text.find(" ", start + 1)
        before, after = text[max(0, start - 60) : start].split(), text[end : end + 60].split()
        if before:
            yield f" {before[-1]}{text[start:end]} "
        if after:
            yield f"{text[start:end]} {after[0]} "


class ToxicityModel:
    """What scoring needs: the matcher's entries and the curve's three coefficients."""

    def __init__(self, lexicon: dict[str, float], exceptions: list[str], curve: list[float]) -> None:
        self.lexicon, self.exceptions, self.curve = lexicon, exceptions, curve

    def score(self, documents: DataFrame) -> DataFrame:
        """Add `toxicity` (0 to 1) and `n_toxic_terms`; a null or empty text scores as one without hits."""
        shared = documents.sparkSession.sparkContext.broadcast(self)  # LEXICON_SIZE entries at most

        @F.pandas_udf("toxicity double, n_toxic_terms int")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            model, table = shared.value, folding()
            matcher = build_matcher(model.lexicon, model.exceptions)
            for texts in batches:
                rows = [_weights(fold(text, table), matcher) for text in texts]
                values = _features(np.array([r[:2] for r in rows]).reshape(-1, 2)) @ np.array(model.curve)
                yield pd.DataFrame({"toxicity": 1 / (1 + np.exp(-values)), "n_toxic_terms": [r[2] for r in rows]})

        kept = [c for c in documents.columns if c not in ("toxicity", "n_toxic_terms")]
        return documents.withColumn("_scores", scores(F.col("text").cast("string"))).select(*kept, "_scores.toxicity", "_scores.n_toxic_terms")


def _weights(text: str, matcher: ahocorasick.Automaton) -> tuple[float, int, int]:
    found = hits(text, matcher)
    return sum(w for _, _, w in found), len(text), len(found)


def _features(weights: np.ndarray) -> np.ndarray:
    """A constant, the summed weight, and the summed weight per thousand characters."""
    total, size = weights[:, 0], weights[:, 1]
    return np.column_stack([np.ones(len(weights)), np.log1p(total), np.log1p(1000 * total / np.maximum(size, 100))])


def fit_curve(weights: np.ndarray, toxic: np.ndarray, steps: int = 30) -> list[float]:
    """Logistic regression with a light ridge, by Newton's method."""
    x, beta = _features(weights), np.zeros(3)
    ridge = np.diag([1e-3, 0.1, 0.1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (toxic - p) - ridge @ beta)
    return beta.tolist()


def learn_toxicity(documents: DataFrame, labels: DataFrame, exceptions: Iterable[str] = ()) -> ToxicityModel:
    """Learn lexicon, exception phrases and curve from labelled documents.

    `labels` holds doc_id and toxic (0 or 1; null rows are ignored). At most
    `TRAINING_TEXTS` labelled rows are used, chosen by a hash of their id.
    Without labelled rows of both kinds the lexicon is empty and every text
    scores 0.5 or less. `exceptions` are phrases in which hits never count.
    """
    spark, table = documents.sparkSession, folding()
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS))
    train = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "toxic").persist()
    sizes = dict(train.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)

    def count(batches, terms_of):
        seen: dict[str, list[int]] = {}
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"], strict=True):
                for term in terms_of(fold(text, table)):
                    seen.setdefault(term, [0, 0])[label] += 1
            if len(seen) > 500_000:
                yield _counted(seen)
                seen = {}
        yield _counted(seen)

    def counted(terms_of) -> DataFrame:
        found = train.mapInPandas(lambda batches: count(batches, terms_of), "term string, clean long, toxic long")
        return found.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))

    ratio = (F.col("toxic") + 0.5) * (clean + 1) / ((F.col("clean") + 0.5) * (toxic + 1))
    deviation = F.sqrt(1 / (F.col("toxic") + 0.5) - 1 / (toxic + 1) + 1 / (F.col("clean") + 0.5) - 1 / (clean + 1))
    surely = F.exp(F.log(ratio) - DEVIATIONS * deviation)
    passed = F.coalesce(*[F.when(surely >= least, least) for least in MIN_RATIOS])
    telling = counted(candidate_terms).where("toxic > 1").withColumn("passed", passed).where("passed is not null")
    rows = telling.orderBy(F.desc("passed"), F.desc("toxic"), "term").limit(LEXICON_SIZE).collect() if toxic and clean else []
    lexicon = choose_lexicon([(r.term, r.toxic, r.clean) for r in rows if r.passed == rows[0].passed], toxic, clean)

    def phrases(text: str) -> set[str]:
        if not matchers:
            matchers.append(build_matcher(lexicon, ()))
        return set(phrases_around(text, hits(text, matchers[0])))

    matchers: list = []  # each task builds its own
    harmless = counted(phrases).where((F.col("clean") >= 3) & (ratio < 1)).orderBy(F.desc("clean"), "term").limit(LEXICON_SIZE)
    excused = [r.term for r in harmless.collect()] if lexicon else []
    excused += [fold(p, table) for p in exceptions]

    def measure(batches):
        matcher = build_matcher(lexicon, excused)
        for batch in batches:
            found = [_weights(fold(text, table), matcher)[:2] for text in batch["text"]]
            yield pd.DataFrame(found, columns=["weight", "size"]).assign(toxic=batch["toxic"].to_numpy())

    points = train.mapInPandas(measure, "weight double, size double, toxic int").toPandas()  # TRAINING_TEXTS rows at most
    train.unpersist()
    curve = fit_curve(points[["weight", "size"]].to_numpy(float), points["toxic"].to_numpy(float)) if toxic and clean else [-1.0, 0.0, 0.0]
    return ToxicityModel(lexicon, excused, curve)


def _counted(seen: dict[str, list[int]]) -> pd.DataFrame:
    return pd.DataFrame([(t, c, x) for t, (c, x) in seen.items()], columns=["term", "clean", "toxic"])


def held_out() -> Column:
    """Rows kept from training, to measure on: a third, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every row of `documents`, learned from the rows of `labels` that aren't held out."""
    documents = read_table(spark, tables_dir, "documents")
    model = learn_toxicity(documents, read_table(spark, tables_dir, "labels").where(~held_out()))
    return model.score(documents.select("doc_id", "text")).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"), "n_toxic_terms")


def drop_toxic(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop every document that scores `THRESHOLD` or more."""
    model = learn_toxicity(documents, read_table(spark, tables_dir, "labels").where(~held_out()))
    return model.score(documents).where(F.col("toxicity") < THRESHOLD).select(documents.columns)
