"""Find benchmark items in documents: a containment join on rare shingles.

An item's windows (ten consecutive words, or all words of a shorter item) are
the sets to find whole. A window occurs only where its rarest shingle occurs,
so of each window just that shingle is joined: one pass over the documents
counts the items' shingles, a second looks up the rarest ones. The shingle's
place in the window fixes where the window must start; it has to fit into the
document there, and then all its words are compared.

Items are looked up in blocks of bounded size, so the benchmark may grow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordspace.llm import hashing
from wordspace.session import cut_lineage
from wordspace.sources.tables import read_table

WINDOW = 10
SHINGLE = 4
#: Item words held at once by the driver and by each task; 8 bytes each.
BLOCK_WORDS = 1 << 20
#: Longer items are looked up in overlapping pieces of this many words.
PIECE_WORDS = 1 << 16


class KeySet:
    """Membership of 64-bit hashes; most that are absent cost one table lookup."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = np.unique(keys)
        self.mask = np.uint64((1 << max(10, int(len(keys) * 16).bit_length())) - 1)
        self.maybe = np.zeros(int(self.mask) + 1, bool)
        self.maybe[self.keys & self.mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in `hashes` that hold a key, and which key."""
        at = np.flatnonzero(self.maybe[hashes & self.mask])
        if not len(at):
            return at, at
        key = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        held = self.keys[key] == hashes[at]
        return at[held], key[held]


class Windows:
    """All windows of a block of items, over the items' words laid end to end."""

    def __init__(self, pieces: list, window: int, shingle: int) -> None:
        words = [np.frombuffer(p.words, np.uint64) for p in pieces]
        sizes = np.array([len(w) for w in words], np.int64)
        self.words = np.concatenate([*words, np.zeros(window, np.uint64)])
        self.items = [p.item_id for p in pieces]
        counts = np.maximum(sizes - window, 0) + 1
        self.piece = np.repeat(np.arange(len(pieces)), counts)
        firsts = np.repeat(np.cumsum(sizes) - sizes - (np.cumsum(counts) - counts), counts)
        self.start = np.arange(counts.sum()) + firsts
        self.length = np.minimum(sizes, window)[self.piece]
        self.widths = {int(n): min(shingle, int(n)) for n in np.unique(self.length)}

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The windows of a length, and the hashes of the shingles of each."""
        which, width = np.flatnonzero(self.length == length), self.widths[length]
        places = self.start[which][:, None] + np.arange(length - width + 1)
        return which, hashing.run_hashes(self.words, width)[places]

    def keys(self) -> dict[int, KeySet]:
        """By width, every shingle of any window."""
        by_width: dict[int, list] = {}
        for length, width in self.widths.items():
            by_width.setdefault(width, []).append(self.shingles(length)[1].ravel())
        return {width: KeySet(np.concatenate(found)) for width, found in by_width.items()}

    def rarest(self, keys: dict[int, KeySet], seen: dict[int, np.ndarray]) -> None:
        """Index each window by its rarest shingle; one that never occurs rules its window out."""
        self.index = {}
        for length, width in self.widths.items():
            which, found = self.shingles(length)
            times = seen[width][np.searchsorted(keys[width].keys, found)]
            best = times.argmin(1)
            row = np.arange(len(which))
            occurs = times[row, best] > 0
            self.index.setdefault(width, []).append((found[row, best][occurs], which[occurs], best[occurs]))
        for width, parts in self.index.items():
            key, which, offset = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.argsort(key, kind="stable")
            self.index[width] = KeySet(key), np.searchsorted(key[order], np.unique(key)), which[order], offset[order]

    def occurrences(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words of all occurrences of windows in rows of words, and the window of each."""
        starts, windows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for width, (keys, firsts, which, offset) in self.index.items():
            at, key = keys.find(hashing.run_hashes(words, width))
            upto = np.append(firsts, len(which))
            many = upto[key + 1] - upto[key]
            entry = np.arange(many.sum()) + np.repeat(upto[key] - (np.cumsum(many) - many), many)
            start, window, at = np.repeat(at, many) - offset[entry], which[entry], np.repeat(at, many)
            row = np.searchsorted(bounds, at, "right") - 1
            fits = (start >= bounds[row]) & (start + self.length[window] <= bounds[row + 1])
            start, window = start[fits], window[fits]
            same = np.ones(len(start), bool)
            for k in range(WINDOW if not len(window) else int(self.length[window].max())):
                inside = k < self.length[window]
                same &= ~inside | (words[np.minimum(start + k, len(words) - 1)] == self.words[self.start[window] + k])
            starts.append(start[same])
            windows.append(window[same])
        return np.concatenate(starts), np.concatenate(windows)


def _rows_of_words(batch: pa.RecordBatch, tables: hashing.Tables) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    data, bounds = hashing.text_buffers(batch["text"])
    for low, high in hashing.slices(bounds):
        yield low, *hashing.word_hashes(data, bounds[low : high + 1], hashing.ALPHANUMERIC, tables)


def item_pieces(items: DataFrame, window: int) -> DataFrame:
    """Word hashes of every item that has words, long ones in overlapping pieces."""
    def pieces(batches):
        tables = hashing.hash_tables()
        for batch in batches:
            ids = batch["item_id"].to_pylist()
            for low, words, bounds in _rows_of_words(batch, tables):
                found = [(ids[low + k], words[i : min(i + PIECE_WORDS + window - 1, bounds[k + 1])].tobytes())
                         for k in range(len(bounds) - 1)
                         for i in range(bounds[k], max(bounds[k] + 1, bounds[k + 1] - window + 1), PIECE_WORDS) if bounds[k] < bounds[k + 1]]
                yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in found], pa.string()),
                                                  pa.array([w for _, w in found], pa.binary())], ["item_id", "words"])

    texts = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(pieces, "item_id string, words binary")


def contained_items(documents: DataFrame, items: DataFrame, window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """Where items occur in documents, word for word.

    Takes documents (doc_id, text) and items (item_id, text); other columns
    are ignored. Words are runs of ASCII letters and digits and non-ASCII
    characters, A-Z compared as a-z. A window is `window` consecutive words
    of an item, or all of a shorter one. Returns per document row: doc_id,
    n_words, spans (array of start and end word of each stretch inside any
    occurring window) and items (sorted distinct ids, as strings, of the items
    with such windows). Null or wordless texts have no words, spans or items;
    items without id count towards spans only. Repeated rows stay.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    pieces = cut_lineage(item_pieces(items, window))
    total = pieces.agg(F.sum(F.length("words") / 8)).first()[0] or 0
    blocks = int(total // BLOCK_WORDS) + 1
    found = None
    for block in range(blocks):
        held = Windows(pieces.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == block).collect(), window, shingle)
        part = _occurrences(spark, texts, held)
        found = part if found is None else found.union(part)
    return found.drop("text_hash") if blocks == 1 else _united(found, blocks)


def _united(found: DataFrame, blocks: int) -> DataFrame:
    """One row for the `blocks` rows of each document, overlapping spans merged."""
    def merge(done, span):
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        overlaps = (F.size(done) > 0) & (last["end"] >= span["start"])
        return F.when(overlaps, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    spans = F.aggregate(F.array_sort(F.flatten(F.collect_list("spans"))), F.array().cast("array<struct<start:int,end:int>>"), merge)
    return (found.groupBy("doc_id", "text_hash", "n_words")
            .agg(spans.alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
                 (F.count("*") / blocks).cast("int").alias("rows"))
            .withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).select("doc_id", "n_words", "spans", "items"))


def _occurrences(spark: SparkSession, texts: DataFrame, held: Windows) -> DataFrame:
    """Per document row, the merged spans and the items of one block of windows."""
    keys = spark.sparkContext.broadcast(held.keys())

    def count(batches):
        tables, sets = hashing.hash_tables(), keys.value
        seen = {width: np.zeros(len(s.keys), np.int64) for width, s in sets.items()}
        for batch in batches:
            for _, words, bounds in _rows_of_words(batch, tables):
                for width, s in sets.items():
                    at, key = s.find(hashing.run_hashes(words, width))
                    whole = at + width <= bounds[np.searchsorted(bounds, at, "right")]
                    seen[width] += np.bincount(key[whole], minlength=len(s.keys))
        for width, times in seen.items():
            key = np.flatnonzero(times)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(key), width, np.int32)), pa.array(key), pa.array(times[key])],
                                             ["width", "key", "times"])

    times = {width: np.zeros(len(s.keys), np.int64) for width, s in keys.value.items()}
    counted = texts.select("text").mapInArrow(count, "width int, key long, times long").groupBy("width", "key").agg(F.sum("times"))
    for width, key, n in counted.collect():  # at most one row for each shingle of the block
        times[width][key] = n
    held.rarest(keys.value, times)
    windows = spark.sparkContext.broadcast(held)

    def find(batches):
        tables, block = hashing.hash_tables(), windows.value
        for batch in batches:
            n_words, spans, items = np.zeros(batch.num_rows, np.int64), [[]] * batch.num_rows, [[]] * batch.num_rows
            for low, words, bounds in _rows_of_words(batch, tables):
                n_words[low : low + len(bounds) - 1] = np.diff(bounds)
                start, window = block.occurrences(words, bounds)
                order = np.argsort(start, kind="stable")
                start, window = start[order], window[order]
                row = np.searchsorted(bounds, start, "right") - 1
                cuts = np.flatnonzero(np.diff(row, prepend=-1))
                for i, j in zip(cuts, [*cuts, len(row)][1:], strict=False):
                    first = start[i:j] - bounds[row[i]]
                    reach = np.maximum.accumulate(first + block.length[window[i:j]])
                    new = np.flatnonzero(np.append(True, first[1:] > reach[:-1]))
                    spans[low + row[i]] = [{"start": int(s), "end": int(e)} for s, e in
                                           zip(first[new], reach[np.append(new[1:], j - i) - 1], strict=True)]
                    items[low + row[i]] = sorted({block.items[p] for p in np.unique(block.piece[window[i:j]])} - {None})
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(n_words), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                 pa.array(items, pa.list_(pa.string()))], ["doc_id", "text_hash", "n_words", "spans", "items"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        find, f"doc_id {kind}, text_hash long, n_words long, spans array<struct<start:int,end:int>>, items array<string>")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each of the `documents` is made of items of `benchmark`.

    Returns doc_id, n_words, n_hit (words inside occurring windows), n_items,
    items_sha256 (of the comma-joined item ids) and contaminated (n_hit > 0).
    """
    found = contained_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def drop_contaminated(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop every document that holds a window of a benchmark item; rows without id stay."""
    found = contained_items(documents, read_table(spark, tables_dir, "benchmark"))
    return documents.join(found.where(F.size("spans") > 0).select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)
