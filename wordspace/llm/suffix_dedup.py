"""Remove every long string that occurs more than once, byte by byte.

Whether a string of `length` bytes repeats is settled by sorting suffixes. Not
every suffix is needed: each string is represented by its anchor, the place
near its start where a short hash is smallest, so equal strings have their
anchors at equal offsets. One pass counts what follows the anchors; only
suffixes at anchors whose next bytes repeat are exchanged. Tasks send them as
sorted runs in which each suffix names only the bytes that it doesn't share
with the one before it, and a loser tree that remembers common prefixes merges
the runs. Suffixes that agree far enough are then compared with the bytes
before them, for every string that lies over the anchor.

Where very many anchors have the same next bytes, their surroundings would all
meet in one task. There, the hashes of the strings themselves are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordspace.llm import hashing
from wordspace.session import cut_lineage
from wordspace.sources.tables import read_table

LENGTH = 400
#: Bytes that are hashed to choose anchors, and bytes of a text looked at in one go.
SEED, SEGMENT = 16, 1 << 19
#: Anchors with the same next bytes that one task may compare; each takes about 7 KB.
MOST_ALIKE = 20_000


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that agree in `known` bytes."""
    low, high = known, min(len(a), len(b))
    if a[low:high] == b[low:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class SortedRun:
    """Suffixes in order, each stored as what it adds to the one before."""

    def __init__(self, shared: np.ndarray, tails: list[bytes], extras: list) -> None:
        self.rest, self.text = iter(zip(shared, tails, extras, strict=True)), b""

    def next(self) -> tuple[int, bytes | None, object]:
        """Bytes shared with the suffix before, the suffix, and what belongs to it; -1 and None at the end."""
        shared, tail, extra = next(self.rest, (-1, None, None))
        self.text = None if tail is None else self.text[:shared] + tail
        return int(shared), self.text, extra


def merge_runs(runs: list[SortedRun]) -> Iterator[tuple[int, bytes, object]]:
    """All suffixes of sorted runs in order, each with its common prefix with the one before.

    A loser tree whose entries know how much they share with the last winner.
    The one that shares more is smaller; bytes are compared only where both
    share equally much, and only beyond that.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    heads = [run.next() for run in runs] + [(-1, None, None)] * (size - len(runs))
    shared = [0 if text is not None else -1 for _, text, _ in heads]
    losers = [0] * size

    def smaller(a: int, b: int) -> int:
        """The run of the two with the smaller head; the other's shared prefix is brought up to date."""
        if shared[a] != shared[b]:
            return a if shared[a] > shared[b] else b
        if shared[a] < 0:
            return a
        x, y = heads[a][1], heads[b][1]
        both = common_prefix(x, y, shared[a])
        first = a if x[both : both + 1] <= y[both : both + 1] else b
        shared[a + b - first] = both
        return first

    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node] = smaller(a, b)
        losers[node] = a + b - winners[node]
    best = winners[1]
    while heads[best][1] is not None:
        yield shared[best], heads[best][1], heads[best][2]
        heads[best] = runs[best].next()
        shared[best] = heads[best][0]
        node = (best + size) // 2
        while node:
            other = losers[node]
            first = smaller(best, other)
            best, losers[node] = first, best + other - first
            node //= 2


def anchors(text: np.ndarray, length: int, tables: hashing.Tables) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all strings of `length` bytes in a text, a hash of the bytes
    that surely follow each within its strings, and the text's running sums."""
    span = length // 2
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(tables.substitute_exact[text] * tables.power[: len(text)], out=sums[1:])
    if len(text) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), sums
    seeds = hashing.mix((sums[SEED:] - sums[:-SEED]) * tables.inverse[: len(text) + 1 - SEED])[: len(text) - length + span]
    # Smallest of every `span` neighbours: running minima from the left and the right of blocks.
    padded = np.full(-(-len(seeds) // span) * span, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(seeds)] = seeds
    blocks = padded.reshape(-1, span)
    left, right = np.minimum.accumulate(blocks, 1).ravel(), np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    strings = len(text) - length + 1
    lowest = np.minimum(right[:strings], left[span - 1 : span - 1 + strings])
    # A seed is an anchor if a string it lies in has it as its smallest.
    at = np.flatnonzero(_reaches(seeds, lowest, span))
    follow = length - span + 1
    return at, hashing.mix((sums[at + follow] - sums[at]) * tables.inverse[at]), sums


def _reaches(seeds: np.ndarray, lowest: np.ndarray, span: int) -> np.ndarray:
    """Which seeds equal the minimum of any of the up to `span` stretches they lie in."""
    padded = np.zeros(-(-(len(seeds) + span) // span) * span, np.uint64)
    padded[span - 1 : span - 1 + len(lowest)] = lowest
    blocks = padded.reshape(-1, span)
    left, right = np.maximum.accumulate(blocks, 1).ravel(), np.maximum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.maximum(right[: len(seeds)], left[span - 1 : span - 1 + len(seeds)]) == seeds


def _segments(batch: pa.RecordBatch, length: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Row, offset and bytes of stretches of every text; each string lies in just one."""
    data, bounds = hashing.text_buffers(batch["text"])
    for row in range(batch.num_rows):
        for start in range(int(bounds[row]), max(int(bounds[row]) + 1, int(bounds[row + 1]) - length + 1), SEGMENT):
            yield row, start - int(bounds[row]), data[start : min(start + SEGMENT + length - 1, int(bounds[row + 1]))]


def repeated_strings(contexts: list[tuple[bytes, bytes, int]], length: int, tables: hashing.Tables) -> np.ndarray:
    """For contexts (bytes before an anchor, bytes from it on, times seen): which of the strings
    that start 0, 1, .. bytes into the context's full width occur more than once."""
    before = length // 2 - 1
    rows = []
    for low in range(0, len(contexts), 2048):
        part = contexts[low : low + 2048]
        flat = np.frombuffer(b"".join(a.rjust(before, b"\0") + b.ljust(length, b"\0") for a, b, _ in part), np.uint8).reshape(len(part), -1)
        sums = np.zeros((len(part), flat.shape[1] + 1), np.uint64)
        np.cumsum(tables.substitute_exact[flat] * tables.power[: flat.shape[1]], axis=1, out=sums[:, 1:])
        rows.append((sums[:, length:] - sums[:, :-length]) * tables.inverse[: before + 1])
    found, start = np.concatenate(rows), np.arange(before + 1)
    valid = (start >= before - np.array([len(a) for a, _, _ in contexts])[:, None]) & (start + length <= before + np.array([len(b) for _, b, _ in contexts])[:, None])
    found[~valid] = hashing.mix(np.arange((~valid).sum(), dtype=np.uint64) + np.uint64(1 << 40))
    order = found.argsort(0)
    ranked = np.take_along_axis(found, order, 0)
    same = np.zeros(found.shape, bool)
    same[1:] = ranked[1:] == ranked[:-1]
    same[:-1] |= same[1:].copy()
    repeated = np.zeros(found.shape, bool)
    np.put_along_axis(repeated, order, same, 0)
    return (repeated | (np.array([n for _, _, n in contexts]) > 1)[:, None]) & valid


def repeated_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte ranges of `text` (row, start, end) made of strings that also start elsewhere; they may overlap.

    `row` must be equal only for equal texts.
    """
    def follow(batches):
        tables = hashing.hash_tables()
        for batch in batches:
            rows, hashes, times = [], [], []
            for row, _, text in _segments(batch, length):
                found, counts = np.unique(anchors(text, length, tables)[1], return_counts=True)
                rows.append(np.full(len(found), row))
                hashes.append(found)
                times.append(counts)
            if rows:
                owner = batch["row"].to_numpy()[np.concatenate(rows)]
                yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(np.concatenate(hashes).view(np.int64)), pa.array(np.concatenate(times))], ["row", "next", "times"])

    anchored = documents.select("row", "text").mapInArrow(follow, "row long, next long, times long")
    repeated = anchored.withColumn("all", F.sum("times").over(Window.partitionBy("next"))).where("all > 1")
    wanted = cut_lineage(repeated.groupBy("row").agg(F.collect_set(F.when(F.col("all") <= MOST_ALIKE, F.col("next"))).alias("wanted"),
                                                     F.collect_set(F.when(F.col("all") > MOST_ALIKE, F.col("next"))).alias("common")))
    parts = max(1, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def runs(batches):
        tables = hashing.hash_tables()
        for batch in batches:
            owners, held = batch["row"].to_numpy(), {}
            listed = [np.array(w.values.to_numpy()).view(np.uint64) for w in batch["wanted"]]
            before = length // 2 - 1
            for row, offset, text in _segments(batch, length):
                at, after, sums = anchors(text, length, tables)
                chosen = np.isin(after, listed[row])
                at, after = at[chosen], after[chosen]
                low, high = np.maximum(at - before, 0), np.minimum(at + length, len(text))
                whole = hashing.mix((sums[high] - sums[low]) * tables.inverse[low] + (at - low).astype(np.uint64)) + (high - low).astype(np.uint64)
                for a, part, key, i, j in zip(at.tolist(), (after % np.uint64(parts)).tolist(), whole.tolist(), low.tolist(), high.tolist(), strict=True):
                    known = held.setdefault(part, {}).get(key)
                    if known is None:
                        held[part][key] = known = (text[a:j].tobytes(), text[i:a].tobytes(), [])
                    known[2].append((int(owners[row]), offset + a))
            for part, found in held.items():
                ordered = sorted(found.values(), key=lambda x: x[0])
                shared = [0, *(common_prefix(a[0], b[0], 0) for a, b in zip(ordered, ordered[1:], strict=False))]
                yield run_row(part, shared, ordered)

    def merge(cell: pd.DataFrame) -> pd.DataFrame:
        tables, spans = hashing.hash_tables(), []
        merged = merge_runs([SortedRun(r.shared, r.tails, list(zip(r.before, r.rows, r.places, strict=True))) for r in cell.itertuples()])
        group: list = []
        for shared, suffix, extra in merged:
            if shared <= length - length // 2 and len(group) >= 1024:
                spans += _spans(group, length, tables)
                group = []
            group.append((suffix, extra))
        spans += _spans(group, length, tables) if group else []
        return pd.DataFrame(spans, columns=["row", "start", "end"], dtype="int64")

    run = "part int, shared array<int>, tails array<binary>, before array<binary>, rows array<array<long>>, places array<array<long>>"
    # All columns stay, as in the caller's join: Spark then shuffles the texts once for all joins.
    spans = (documents.join(wanted.where(F.size("wanted") > 0).drop("common"), "row").mapInArrow(runs, run)
             .groupBy("part").applyInPandas(merge, "row long, start long, end long"))
    common = wanted.where(F.size("common") > 0).drop("wanted")
    return spans if common.isEmpty() else spans.union(_counted_spans(documents.join(common, "row"), length))


def _strings_over(text: np.ndarray, common: np.ndarray, length: int, tables: hashing.Tables) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of all strings of a text that lie over an anchor with one of the given next bytes."""
    at, after, sums = anchors(text, length, tables)
    at, count = at[np.isin(after, common)], max(0, len(text) - length + 1)
    edges = np.zeros(count + 1, np.int64)
    np.add.at(edges, np.minimum(np.maximum(at - length // 2 + 1, 0), count), 1)
    np.add.at(edges, np.minimum(at + 1, count), -1)
    starts = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
    return starts, hashing.mix((sums[starts + length] - sums[starts]) * tables.inverse[starts])


def _counted_spans(documents: DataFrame, length: int) -> DataFrame:
    """Repeated byte ranges around the anchors in `common`, from a count of every string over them.

    Counts are combined before the shuffle, so a string that is everywhere
    costs little. Only strings that occur once go back to their texts.
    """
    def counted(held):
        found, owners, starts = (np.concatenate(column) for column in zip(*held, strict=True))
        found, first, times = np.unique(found, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (found, times, owners[first], starts[first])], ["string", "times", "row", "start"])

    def strings(batches):
        tables = hashing.hash_tables()
        for batch in batches:
            owners, common, held, size = batch["row"].to_numpy(), batch["common"].to_pylist(), [], 0
            for row, offset, text in _segments(batch, length):
                starts, found = _strings_over(text, np.array(common[row], np.int64).view(np.uint64), length, tables)
                held.append((found.view(np.int64), np.full(len(found), owners[row]), offset + starts))
                size += len(found)
                if size > 500_000:
                    yield counted(held)
                    held, size = [], 0
            if held:
                yield counted(held)

    def spans(batches):
        tables = hashing.hash_tables()
        for batch in batches:
            owners, common, single, held = batch["row"].to_numpy(), batch["common"].to_pylist(), batch["single"].to_pylist(), []
            for row, offset, text in _segments(batch, length):
                starts, _ = _strings_over(text, np.array(common[row], np.int64).view(np.uint64), length, tables)
                starts = np.setdiff1d(starts + offset, np.array(single[row] or [], np.int64))
                if len(starts):
                    breaks = np.flatnonzero(np.diff(starts) > 1)
                    first, last = starts[np.append(0, breaks + 1)], starts[np.append(breaks, len(starts) - 1)]
                    held.append((np.full(len(first), owners[row]), first, last + length))
            if held:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*held, strict=True)], ["row", "start", "end"])

    single = (documents.mapInArrow(strings, "string long, times long, row long, start long")
              .groupBy("string").agg(F.sum("times").alias("times"), F.min("row").alias("row"), F.min("start").alias("start"))
              .where("times = 1").groupBy("row").agg(F.collect_list("start").alias("single")))
    return documents.join(single, "row", "left").mapInArrow(spans, "row long, start long, end long")


def run_row(part: int, shared: list[int], ordered: list[tuple]) -> pa.RecordBatch:
    """One sorted run as a row."""
    columns = [shared, [s[0][n:] for n, s in zip(shared, ordered, strict=True)], [s[1] for s in ordered],
               [[r for r, _ in s[2]] for s in ordered], [[p for _, p in s[2]] for s in ordered]]
    kinds = [pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *(pa.array([c], pa.list_(k)) for c, k in zip(columns, kinds, strict=True))],
                                      ["part", "shared", "tails", "before", "rows", "places"])


def _spans(group: list, length: int, tables: hashing.Tables) -> list[tuple[int, int, int]]:
    """Repeated byte ranges around the anchors of a stretch of sorted suffixes."""
    repeated = repeated_strings([(before, suffix, len(rows)) for suffix, (before, rows, _) in group], length, tables)
    edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (which, first), (_, last) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    shift = 1 - length // 2
    return [(int(row), int(place) + shift + i, int(place) + shift + j - 1 + length)
            for k, i, j in zip(which.tolist(), first.tolist(), last.tolist(), strict=True)
            for row, place in zip(group[k][1][1], group[k][1][2], strict=True)]


def without_repeated_strings(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Documents without any byte that lies in a string of `length` bytes which also starts elsewhere.

    Texts are taken as UTF-8 and judged as they come in, so no occurrence
    stays. "Elsewhere" is any other place in any row, the same row included.
    Returns per row: doc_id, n_bytes, removed (start and end of each maximal
    removed range) and kept (the other bytes; a cut may fall within a
    character). Null counts as empty. Repeated rows stay, and are copies of
    each other; rows without id are treated like others.
    """
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(texts, length).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches):
        for batch in batches:
            removed, kept, sizes = [], [], []
            for text, found in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                data, ranges = text.encode(), []
                for span in sorted(found or (), key=lambda s: s["start"]):
                    if ranges and span["start"] <= ranges[-1]["end"]:
                        ranges[-1]["end"] = max(ranges[-1]["end"], span["end"])
                    else:
                        ranges.append(dict(span))
                stops = [0, *(x for r in ranges for x in (r["start"], r["end"])), len(data)]
                removed.append(ranges)
                kept.append(b"".join(data[a:b] for a, b in zip(stops[::2], stops[1::2], strict=True)))
                sizes.append(len(data))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return (texts.join(spans, "row", "left").select("doc_id", "text", "spans")
            .mapInArrow(cut, f"doc_id {kind}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"))


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each of the `documents`: sizes and a digest of the kept bytes."""
    found = without_repeated_strings(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
