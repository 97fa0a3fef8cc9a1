"""Exact near-duplicate search: a Jaccard join of word-shingle sets.

The 64-bit hashes of a set's shingles are dealt into segments by hash range.
If two sets differ in at most H shingles and there are H + 1 + `spare`
segments, more than `spare` segments are equal. So a set may leave out its
`spare` commonest segments, empty ones included, and still meets every
similar set in one of the others. Rows that meet are compared exactly, in
blocks of bounded size, by whole shingle sets.

Sets with more empty segments than that add one-deletion neighbourhoods
(every segment without one of its shingles), which find segments that differ
by one; sets so small that even those can't guarantee a meeting add each
shingle by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordspace.llm import hashing
from wordspace.llm.graph import connected_components
from wordspace.session import cut_lineage
from wordspace.sources.tables import read_table

#: Share of segments that a set may leave out because they are too common.
SPARE_SHARE = 0.25
#: A task compares two blocks, each of about this many sets and shingles at most.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 1 << 20


def size_bands(percent: int) -> np.ndarray:
    """First set size of each band; two sets that can be similar lie at most one band apart."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, edges[-1] * 100 // percent))
    return np.array(edges)


def band_segments(edges: np.ndarray, band: int, percent: int) -> tuple[int, int]:
    """Of a band's sets and any similar larger ones: the most shingles in
    which two can differ, and how many segments may be left out."""
    small = int(edges[band + 1]) - 1
    differ = (small + small * 100 // percent) * (100 - percent) // (100 + percent)
    return differ, int(np.ceil(SPARE_SHARE * (differ + 1))) + 1


def set_signatures(shingles: np.ndarray, edges: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, int]]:
    """Keys under which a set is indexed in each band it needs, and how many
    of the commonest it may leave out there."""
    size, token = len(shingles), hashing.mix(shingles)
    lowest = -(-size * percent // 100)
    bands = range(int(np.searchsorted(edges, lowest, "right")) - 1, int(np.searchsorted(edges, size, "right")))
    for band in bands:
        differ, spare = band_segments(edges, band, percent)
        segments = differ + 1 + spare
        segment = (((shingles >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(segment, kind="stable")
        counts = np.bincount(segment, minlength=segments)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(token[order], dtype=np.uint64)])
        ends = np.cumsum(counts)
        content = sums[ends] - sums[ends - counts]
        salt = hashing.mix(np.arange(segments, dtype=np.uint64) + np.uint64(band << 40) + np.uint64(1))
        full = counts > 0
        keys, left_out = [hashing.mix(content[full] + salt[full])], spare - int((~full).sum())
        if left_out < 0:
            several = counts[segment] > 1
            keys.append(hashing.mix((content[segment] - token + salt[segment])[several]))
            if np.minimum(counts, 2).sum() <= differ:
                keys.append(hashing.mix(token + np.uint64(band)))
        yield np.concatenate(keys), max(0, left_out)


def _sets(batch: pa.RecordBatch, width: int, tables: hashing.Tables) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of every row of a batch."""
    data, bounds = hashing.text_buffers(batch["text"])
    for low, high in hashing.slices(bounds):
        words, starts = hashing.word_hashes(data, bounds[low : high + 1], hashing.NOT_SPACE, tables)
        found, rows = hashing.shingle_hashes(words, starts, width)
        cuts = np.searchsorted(rows, np.arange(high - low + 1))
        for k in range(high - low):
            yield low + k, np.unique(found[cuts[k] : cuts[k + 1]])


def _set_id(shingles: np.ndarray) -> int:
    """A 64-bit fingerprint that equal sets share."""
    total = hashing.mix(shingles ^ np.uint64(len(shingles))).sum(dtype=np.uint64)
    return int(hashing.mix(np.array([total])).view(np.int64)[0])


def near_duplicates(documents: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of `percent` or more.

    Takes columns doc_id and text; others are ignored. Returns per row:
    doc_id, n_shingles (distinct `width`-word shingles; a shorter text is one
    shingle, a null or blank text has none) and component_id, the smallest
    doc_id that links can reach. Texts without shingles link with nothing.
    Repeated rows stay, in the same group. A text that has no row with an id
    groups with its exact copies only, and their component_id is null.
    """
    def sizes(batches):
        tables = hashing.hash_tables()
        for batch in batches:
            rows = [(len(s), _set_id(s)) for _, s in _sets(batch, width, tables)]
            n, ids = (pa.array(x, pa.int64()) for x in (zip(*rows, strict=True) if rows else ((), ())))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], n, ids], ["doc_id", "n_shingles", "set_id"])

    def index(batches):
        tables, edges, seen = hashing.hash_tables(), size_bands(percent), set()
        for batch in batches:
            keys, ids, group, held = [], [], [], 0
            for _, shingles in _sets(batch, width, tables):
                set_id = _set_id(shingles)
                if not len(shingles) or set_id in seen:
                    continue
                seen.add(set_id)
                for band, (found, left_out) in enumerate(set_signatures(shingles, edges, percent)):
                    keys.append(found)
                    ids.append(np.full(len(found), set_id))
                    group.append(np.full(len(found), 2 * left_out + band))
                    held += len(found)
                if held > 500_000:
                    yield _entries(keys, ids, group)
                    keys, ids, group, held = [], [], [], 0
            if held:
                yield _entries(keys, ids, group)

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = cut_lineage(texts.mapInArrow(sizes, "doc_id long, n_shingles long, set_id long"))
    classes = rows.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("size"))

    # Only segments that several sets share matter; each set then leaves out its commonest ones.
    by_key = Window.partitionBy("key")
    shared = (texts.select("text").mapInArrow(index, "key long, set_id long, place int")
              .select("*", F.count("*").over(by_key).alias("sets"), F.min("set_id").over(by_key).alias("low"),
                      F.max("set_id").over(by_key).alias("high"))
              .where("low < high").select("key", "set_id", "place", "sets").distinct())
    commonest = Window.partitionBy("set_id", "place").orderBy(F.desc("sets"), "key")
    kept = cut_lineage(shared.withColumn("nth", F.row_number().over(commonest))
                       .where("nth > shiftright(place, 1)").select("key", "set_id").distinct())

    # Sets that meet, directly or by way of others, are compared in blocks.
    met = connected_components(kept.withColumn("other", F.min("set_id").over(by_key)).select("set_id", "other"))
    met = met.union(met.select("component", "component").distinct()).toDF("set_id", "area")
    met = met.join(classes, "set_id").where("first_id is not null")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES)).cast("int")
    placed = (met.join(met.groupBy("area").agg(blocks.alias("blocks")), "area")
              .join(kept.groupBy("set_id").agg(F.collect_set("key").alias("keys")), "set_id"))
    links = _verified_links(texts.where("doc_id is not null").join(placed, F.col("doc_id") == F.col("first_id")), percent, width)

    joined = connected_components(links)
    linked = joined.union(joined.select("component", "component").distinct()).toDF("first_id", "component_id")
    groups = classes.join(linked, "first_id", "left").select("set_id", F.coalesce("component_id", "first_id").alias("component_id"))
    return (rows.join(groups, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def _entries(keys: list, ids: list, group: list) -> pa.RecordBatch:
    columns = [np.concatenate(keys).view(np.int64), np.concatenate(ids).astype(np.int64), np.concatenate(group).astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "set_id", "place"])


def _verified_links(placed: DataFrame, percent: int, width: int) -> DataFrame:
    """Links between the documents of each area, enough to connect every group.

    An area's sets are dealt into blocks, and each pair of blocks is one
    group, so no task holds more than two blocks however large the area is.
    """
    def measure(batches):
        tables = hashing.hash_tables()
        for batch in batches:
            sets = [s.tobytes() for _, s in _sets(batch, width, tables)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["area"], batch["blocks"], batch["keys"], pa.array(sets, pa.binary())],
                ["doc_id", "area", "blocks", "keys", "shingles"])

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(block_links(cell, percent), columns=["a", "b"], dtype="int64")

    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                         lambda o: F.struct(F.least(o, "block").alias("low"), F.greatest(o, "block").alias("high")))
    return (placed.select("doc_id", "text", "area", "blocks", "keys")
            .mapInArrow(measure, "doc_id long, area long, blocks int, keys array<long>, shingles binary")
            .withColumn("block", block).withColumn("pair", F.explode(others)).drop("blocks")
            .groupBy("area", "pair").applyInPandas(compare, "a long, b long"))


def block_links(cell: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets among two blocks (or within one).

    Only sets with a common key are compared, and only while they aren't yet
    connected, so a large group of copies costs about one comparison a member.
    """
    ids, sides = cell["doc_id"].to_numpy(), cell["block"].to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in cell["shingles"]]
    sizes, label = np.array([len(s) for s in sets]), np.arange(len(sets))
    across = len(set(sides)) > 1
    lengths = cell["keys"].map(len).to_numpy()
    keys, owners = np.concatenate(cell["keys"].to_numpy()), np.repeat(np.arange(len(sets)), lengths)
    _, keys = np.unique(keys, return_inverse=True)
    order = np.argsort(keys, kind="stable")
    members, starts = owners[order], np.concatenate([[0], np.cumsum(np.bincount(keys))])
    own = np.concatenate([[0], np.cumsum(lengths)])
    links = []
    for a in range(len(sets)):
        near = np.zeros(len(sets), bool)
        for key in keys[own[a] : own[a + 1]]:
            near[members[starts[key] : starts[key + 1]]] = True
        near[a:] = False
        near &= (100 * np.minimum(sizes, sizes[a]) >= percent * np.maximum(sizes, sizes[a]))
        if across:
            near &= sides != sides[a]
        left = np.flatnonzero(near)
        while len(left := left[label[left] != label[a]]):
            some, left = left[:64], left[64:]
            found = np.concatenate([sets[b] for b in some])
            at = np.minimum(np.searchsorted(sets[a], found), len(sets[a]) - 1)
            common = np.add.reduceat((sets[a][at] == found).astype(np.int64), np.concatenate([[0], np.cumsum(sizes[some])[:-1]]))
            for b in some[100 * common >= percent * (sizes[some] + sizes[a] - common)]:
                if label[b] != label[a]:
                    label[label == label[b]] = label[a]
                    links.append((int(ids[a]), int(ids[b])))
    return links


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the table `documents`."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop every document but the one with the smallest id of each near-duplicate group.

    Documents without id stay.
    """
    copies = near_duplicates(documents).where("component_id < doc_id").select("doc_id").distinct()
    return documents.join(copies, "doc_id", "left_anti").select(documents.columns)
