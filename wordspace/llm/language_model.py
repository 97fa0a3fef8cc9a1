"""Score texts with a smoothed n-gram model that is as large as its corpus.

The model is a weighted backoff automaton. A state is a run of words that the
training texts hold; an arc leads from it to each word that followed there,
weighted with that word's log probability. Any other word takes the state's
failure arc to the next shorter state, which has a weight too. A text is
walked once from left to right, and the weights on its way add up.

No task holds the whole automaton. Texts are dealt into shards, each shard
asks for the counts of its own n-grams only, then for the number of words
that follow its states, and builds the part of the automaton that its texts
can reach. Requests and answers travel as sorted
arrays of 64-bit hashes, so an answer needs no keys and a shard sends each
n-gram once, however common it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordspace.llm import hashing
from wordspace.sources.tables import read_table

#: Words in an n-gram.
ORDER = 2
#: Taken off every count of a word after a state, for words not seen there.
DISCOUNT = 0.75
#: Tokens in a shard of texts, and n-grams whose counts one task adds up.
SHARD_TOKENS, PART_KEYS = 3 << 19, 1 << 21
#: Stands for the end of a text, and for the place before its first word.
END = np.uint64(0x5DEECE66D1CE4E5B)


class Shard:
    """Tokens of some texts: each is its words between two ends; the first end isn't scored."""

    def __init__(self, texts: pa.ChunkedArray | pa.Array, order: int, tables: hashing.Tables) -> None:
        column = texts.cast(pa.large_string())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
        data, bounds = hashing.text_buffers(column)
        words, starts = hashing.word_hashes(data, bounds, hashing.NOT_SPACE, tables)
        rows = np.repeat(np.arange(len(column)), np.diff(starts))
        self.begins = starts[:-1] + 2 * np.arange(len(column))
        self.tokens = np.full(len(words) + 2 * len(column), END)
        self.tokens[np.arange(len(words)) + 2 * rows + 1] = words
        self.sizes = np.diff(np.append(self.begins, len(self.tokens)))
        self.order = order

    def depth(self) -> np.ndarray:
        """How many tokens precede each in its text."""
        return np.arange(len(self.tokens)) - np.repeat(self.begins, self.sizes)

    def grams(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Sorted hashes of all n-grams up to `order`, and for each length the place of those that end at each token."""
        depth = self.depth()
        found = [self.tokens]
        for width in range(2, self.order + 1):
            runs = np.zeros(len(self.tokens), np.uint64)
            runs[width - 1 :] = hashing.run_hashes(self.tokens, width)
            found.append(np.where(depth >= width - 1, runs, END))
        places, keys = pd.factorize(np.concatenate(found))
        order = np.argsort(keys)
        rank = np.empty(len(keys), np.int64)
        rank[order] = np.arange(len(keys))
        return keys[order], np.split(rank[places], self.order)

    def counted(self, training: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all n-grams, and how often each occurs in the rows to train on."""
        keys, places = self.grams()
        counts = np.zeros(len(keys), np.int64)
        scored = np.repeat(training, self.sizes)
        scored[self.begins] = False
        for width, at in enumerate(places, 1):
            inside = scored.copy()
            for before in range(1, width - 1):  # fewer words came before these
                inside[np.minimum(self.begins + before, self.begins + self.sizes - 1)] = False
            counts += np.bincount(at[inside], minlength=len(keys))
        return keys, counts

    def followers(self, keys: np.ndarray, places: list[np.ndarray], new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all states, and how many of the n-grams marked as `new` go on from each."""
        states, counts = np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        depth = self.depth()
        for width in range(2, self.order + 1):
            shorter = places[width - 2]
            states[shorter] = True
            ends = np.flatnonzero(depth >= width - 1)
            example = np.full(len(keys), -1)
            example[places[width - 1][ends]] = ends
            example = example[new & (example >= 0)]
            counts += np.bincount(shorter[example - 1], minlength=len(keys))
        return np.flatnonzero(states), counts[states]

    def walk(self, places: list[np.ndarray], totals: np.ndarray, followers: np.ndarray, tokens: int, words: int, discount: float) -> dict[str, np.ndarray]:
        """Walk all texts through the automaton made of their n-grams' counts in training.

        The state before a token is the longest run of tokens there that the
        training texts hold. So all states are known at once, and every step
        of the walks is taken in the same array operations.
        """
        depth = self.depth()
        counts = totals[places[0]]
        chance = (counts + 0.5) / (tokens + 0.5 * (words + 1))
        weight = base = np.log10(chance)
        for width in range(2, self.order + 1):
            state = np.append(0, places[width - 2][:-1])
            known = np.where(depth >= width - 1, totals[state], 0)
            arcs = np.where(known > 0, totals[places[width - 1]], 0)
            known, left = np.maximum(known, 1), np.where(known > 0, discount * followers[state] / np.maximum(known, 1), 1)
            chance = np.where(arcs > 0, (arcs - discount) / known, 0) + left * chance
            weight = np.where(arcs > 0, np.log10(chance), weight + np.log10(left))
        scored = depth > 0

        def added(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(np.where(scored, values, 0), self.begins) if len(self.begins) else values

        return {"n_tokens": self.sizes - 1, "n_known": added((counts > 0).astype(np.int64)), "base_score": added(base), "score": added(weight)}


def _corpus_size(documents: DataFrame) -> tuple[int, int, int]:
    """Tokens of all texts, and tokens and distinct tokens of those to train on."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = hashing.hash_tables()
        for batch in batches:
            shard = Shard(batch["text"], 1, tables)
            keys, counts = shard.counted(batch["training"].to_numpy(zero_copy_only=False))
            words = [pa.array(keys[counts > 0].view(np.int64)), pa.array(counts[counts > 0])]
            yield pa.RecordBatch.from_arrays(words, ["word", "n"])
            yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([int((shard.sizes - 1).sum())])], ["word", "n"])

    words = documents.select("text", "training").mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    size = words.agg(F.sum(F.when(F.col("word").isNull(), F.col("n"))), F.sum(F.when(F.col("word").isNotNull(), F.col("n"))), F.count("word")).first()
    return tuple(int(n or 0) for n in size)


def _packed(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on, as equal bytes in a row compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpacked(packed: pa.Scalar, kind: type) -> np.ndarray:
    planes = np.frombuffer(packed.as_py(), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _parted(shard: pa.Scalar, keys: np.ndarray, counts: np.ndarray, parts: int) -> pa.Table:
    """A shard's sorted keys, as steps from one to the next, and their counts, cut into `parts` parts of the hash range."""
    edges = np.array([part * (1 << 64) // parts for part in range(1, parts)], np.uint64)
    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    found = [(n, _packed(np.diff(keys[a:b], prepend=np.uint64(0))), _packed(counts[a:b].astype(np.uint32))) for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
    part, keys, counts = zip(*found, strict=True) if found else ((), (), ())
    return pa.table([pa.array(part, pa.int32()), pa.array([shard.as_py()] * len(part), pa.int32()), pa.array(keys, pa.binary()), pa.array(counts, pa.binary())],
                    ["part", "shard", "keys", "counts"])


def _added(requests: DataFrame) -> DataFrame:
    """For each shard's keys, in their order: twice the count over all shards, plus 1 in the first shard that counted one."""
    def added(rows: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpacked(k, np.uint64)) for k in rows["keys"]]
        counts = np.concatenate([_unpacked(c, np.uint32) for c in rows["counts"]])
        places, _ = pd.factorize(np.concatenate(keys))
        totals = np.bincount(places, counts).astype(np.int64)
        counted = np.flatnonzero(counts)[::-1]
        first = np.full(len(totals), -1)
        first[places[counted]] = counted
        answers = 2 * totals[places]
        answers[first[first >= 0]] += 1
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        return pa.table({"part": rows["part"], "shard": rows["shard"], "answers": pa.array([_packed(a) for a in np.split(answers, cuts)], pa.binary())})

    return requests.groupBy("part").applyInArrow(added, "part int, shard int, answers binary")


def _joined(answers: pa.Table) -> np.ndarray:
    """A shard's answers in the order of its keys."""
    parts = [_unpacked(a, np.int64) for a in answers.sort_by("part")["answers"]]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def score_texts(documents: DataFrame, training: Column, order: int = ORDER, discount: float = DISCOUNT) -> DataFrame:
    """Log10 probability of every text under a model of the texts where `training` is true.

    `documents` holds doc_id and text; other columns may serve `training`.
    Tokens are runs of anything but white space, A-Z as a-z, and one end per
    text; null text is empty, and a null `training` is false. Returns doc_id,
    n_tokens, n_known (tokens that occur in training), train_tokens,
    base_score (each token by its own frequency) and score; one row for each
    row, repeated ones included. Without training texts both scores are 0.

    A token's chance after a state is its count there less `discount`, by the
    state's count. What the discounts save goes to the shorter state.
    """
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    tokens, train_tokens, words = _corpus_size(texts)
    shards, parts = tokens // SHARD_TOKENS + 1, tokens * order // PART_KEYS + 1
    texts = texts.withColumn("shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).cast("int"))
    request = "part int, shard int, keys binary, counts binary"

    def count_runs(key: tuple, rows: pa.Table) -> pa.Table:
        shard = Shard(rows["text"], order, hashing.hash_tables())
        return _parted(key[0], *shard.counted(rows["training"].to_numpy()), parts)

    def count_followers(key: tuple, rows: pa.Table, counts: pa.Table) -> pa.Table:
        shard = Shard(rows["text"], order, hashing.hash_tables())
        keys, places = shard.grams()
        states, found = shard.followers(keys, places, _joined(counts) % 2 == 1)
        return _parted(key[0], keys[states], found, parts)

    def walk(rows: pa.Table, answers: pa.Table) -> pa.Table:
        shard = Shard(rows["text"], order, hashing.hash_tables())
        totals, found = (_joined(answers.filter(pc.equal(answers["round"], n))) // 2 for n in (1, 2))
        keys, places = shard.grams()
        followers = np.zeros(len(keys), np.int64)
        if order > 1:
            followers[shard.followers(keys, places, np.zeros(len(keys), bool))[0]] = found
        return pa.table({"doc_id": rows["doc_id"], **shard.walk(places, totals, followers, train_tokens, words, discount)})

    dealt = texts.groupBy("shard")
    counts = _added(dealt.applyInArrow(count_runs, request))
    followers = _added(dealt.cogroup(counts.groupBy("shard")).applyInArrow(count_followers, request))
    answers = counts.withColumn("round", F.lit(1)).union(followers.withColumn("round", F.lit(2)))
    kind = texts.schema["doc_id"].dataType.simpleString()
    scores = dealt.cogroup(answers.groupBy("shard")).applyInArrow(walk, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scores.select("doc_id", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def held_out() -> Column:
    """Rows kept from training, to measure on: a fifth, by a checksum of the id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 1


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable every text of `documents` is, by a model of those that aren't held out."""
    scores = score_texts(read_table(spark, tables_dir, "documents"), ~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), *scores.columns[1:])
