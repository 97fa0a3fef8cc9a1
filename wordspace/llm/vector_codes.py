"""Compress vectors to a few bytes: one codebook entry for each part of a vector.

Codebooks come from k-means in whole numbers, so results are the same on any
cluster. Most distances are never computed. Each part keeps its b closest
entries with lower bounds for their distances, in order, and one outer bound
for all other entries. When entries move, the bounds fall by as much. A part
whose own entry is closer than all bounds keeps it; otherwise only the entries
whose bounds it exceeds are compared, exactly. Where short lists do, b shrinks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordspace.llm.vector_search import usable
from wordspace.session import new_work_dir
from wordspace.sources.store import delete_own
from wordspace.sources.tables import read_table

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Close entries kept for each part: so many at first, and at least.
MOST_CLOSE, LEAST_CLOSE = 8, 2
#: A list may be too short for this share of the parts.
TOO_SHORT = 0.02
#: Bounds are stored in 32 bits, rounded down.
ROUNDED, LARGEST_BOUND = 1 - 2.0**-20, 3e38
#: Vectors with larger components can't be compared, since their distances exceed all floats.
LARGEST = 1e140
STATE = "close binary, bounds binary, error long, sums array<struct<slot:int, component:int, limb:int, total:long>>"


def exact_in_floats(largest: float, size: int) -> bool:
    """Whether squared distances of vectors of this size, with components up to `largest`, are exact in floats."""
    return largest**2 * 4 * size < 2.0**52


def whole(vectors: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """Components as floor(scale * x): floats where all arithmetic on them is exact, else integers of any size."""
    if exact_in_floats(float(np.abs(vectors).max(initial=0)) * scale, vectors.shape[1]):
        return np.floor(vectors * float(scale))
    exact = np.frompyfunc(lambda x: (int(x) * scale if abs(x) >= 2.0**53 else int(np.floor(x * scale))), 1, 1)
    return exact(vectors).astype(object)


def distances(vectors: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of each vector to its own row of entries, exactly."""
    return ((vectors[:, None, :] - entries) ** 2).sum(2)


class Part:
    """One part of a batch's vectors: each row's closest entries, and bounds for the following and for all others.

    `bounds[:, i]` is no more than the distance to any entry but the first
    i + 1 of `close`.
    """

    def __init__(self, vectors: np.ndarray, book: np.ndarray, close: np.ndarray | None, bounds: np.ndarray | None) -> None:
        self.vectors, self.book = vectors, book
        if close is None:
            self.close = np.zeros((len(vectors), min(MOST_CLOSE, len(book))), np.uint8)
            self.bounds = np.zeros(self.close.shape)
            self.search(np.arange(len(vectors)))
        else:
            self.close, self.bounds = close, bounds

    def moved(self, steps: np.ndarray) -> None:
        """Lower the bounds by how far the entries moved, then look again where they no longer decide."""
        self.bounds[:, :-1] -= steps[self.close[:, 1:]]
        self.bounds[:, -1] -= steps.max()
        self.bounds = np.minimum.accumulate(self.bounds[:, ::-1], axis=1)[:, ::-1].copy()
        own = self.own()
        needed = (np.sqrt(own.astype(float))[:, None] >= self.bounds).sum(1)
        width = self.close.shape[1]
        for reach in range(1, width):
            self.compare(np.flatnonzero(needed == reach), reach + 1)
        self.search(np.flatnonzero(needed == width))
        keep = next((b for b in range(LEAST_CLOSE, width) if (needed >= b).mean() <= TOO_SHORT), width)
        self.close, self.bounds = self.close[:, :keep], self.bounds[:, :keep]

    def own(self) -> np.ndarray:
        """Squared distance to the closest entry."""
        return ((self.vectors - self.book[self.close[:, 0]]) ** 2).sum(1)

    def compare(self, rows: np.ndarray, reach: int) -> None:
        """Order the first `reach` close entries of some rows by distance; no other entry can be closer."""
        if len(rows):
            listed = np.sort(self.close[rows, :reach], axis=1)
            self.order(rows, listed, distances(self.vectors[rows], self.book[listed]), self.bounds[rows, reach - 1])

    def search(self, rows: np.ndarray) -> None:
        """Compare some rows with all entries."""
        if len(rows):
            every = np.broadcast_to(np.arange(len(self.book), dtype=np.uint8), (len(rows), len(self.book)))
            self.order(rows, every, distances(self.vectors[rows], self.book[None]), np.full(len(rows), np.inf))

    def order(self, rows: np.ndarray, listed: np.ndarray, squares: np.ndarray, beyond: np.ndarray) -> None:
        """Store entries by distance, ties by index; `beyond` bounds the entries not listed."""
        order = np.argsort(squares, axis=1, kind="stable")
        width = min(self.close.shape[1], listed.shape[1])
        self.close[rows, :width] = np.take_along_axis(listed, order, 1)[:, :width]
        after = np.sqrt(np.take_along_axis(squares, order, 1).astype(float))[:, 1 : width + 1]
        after = np.minimum(np.column_stack([after, beyond]), beyond[:, None])[:, :width]
        self.bounds[rows, :width] = after


def _cuts(width: int, parts: int) -> list[slice]:
    return [slice(p * width // parts, (p + 1) * width // parts) for p in range(parts)]


def _limbs(value: int) -> Iterator[int]:
    """A whole number in steps of 32 bits, the last one signed; sums of steps are sums of numbers."""
    while not -(1 << 31) <= value < 1 << 31:
        yield value & 0xFFFFFFFF
        value >>= 32
    yield value


def _stored(rows: list[bytes], kind: type, parts: int) -> np.ndarray:
    """Stored lists as (row, part, place), cut to the shortest list."""
    size = np.dtype(kind).itemsize * parts
    shortest = min(map(len, rows)) // size
    if any(len(r) != shortest * size for r in rows):
        rows = [np.frombuffer(r, kind).reshape(parts, -1)[:, :shortest].tobytes() for r in rows]
    return np.frombuffer(b"".join(rows), kind).reshape(len(rows), parts, shortest)


def _assigned(batches: Iterator[pa.RecordBatch], books: list[list[list[int]]], steps: list[list[float]] | None, scale: int, kept: pa.DataType, state: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Each vector's closest entries; the last row of a task has its sums for the next codebooks."""
    parts, totals = len(books), {}
    largest = float(max(abs(v) for book in books for entry in book for v in entry))
    for batch in batches:
        batch = batch.filter(batch["vector"].is_valid())
        if not batch.num_rows:
            continue
        vectors = whole(batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(float).reshape(batch.num_rows, -1), scale)
        entries = [np.array(book, object) for book in books]
        if vectors.dtype != object and exact_in_floats(largest, vectors.shape[1]):
            entries = [e.astype(float) for e in entries]
        elif vectors.dtype != object:
            vectors = vectors.astype(np.int64).astype(object)
        close = bounds = None
        if steps is not None:
            close = _stored(batch["close"].to_pylist(), np.uint8, parts)
            bounds = _stored(batch["bounds"].to_pylist(), np.float32, parts).astype(float)
        found = []
        for p, cut in enumerate(_cuts(vectors.shape[1], parts)):
            part = Part(vectors[:, cut], entries[p], None if close is None else close[:, p].copy(), None if bounds is None else bounds[:, p].copy())
            if steps is not None:
                part.moved(np.array(steps[p]))
            found.append(part)
            first = part.close[:, 0]
            for entry in np.unique(first):
                mine = part.vectors[first == entry]
                for component, total in enumerate([len(mine), *mine.sum(0).tolist()]):
                    at = (p * 256 + int(entry), component)
                    totals[at] = totals.get(at, 0) + int(total)
        width = min(part.close.shape[1] for part in found)
        close = np.stack([part.close[:, :width] for part in found], 1)
        bounds = np.stack([part.bounds[:, :width] for part in found], 1)
        bounds = np.where(np.isinf(bounds), bounds, np.minimum(bounds, LARGEST_BOUND) * ROUNDED).astype(np.float32)
        errors = [int(e) if e < 1 << 63 else None for e in sum(part.own() for part in found).tolist()]
        yield pa.RecordBatch.from_arrays([batch["kept"].cast(kept), batch["vector"], pa.array([r.tobytes() for r in close], pa.binary()), pa.array([r.tobytes() for r in bounds], pa.binary()),
                                          pa.array(errors, pa.int64()), pa.nulls(batch.num_rows, state.field("sums").type)], schema=state)
    if totals:
        sums = [{"slot": s, "component": c, "limb": n, "total": v} for (s, c), total in totals.items() for n, v in enumerate(_limbs(total))]
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip([None, None, None, None, None, sums], state, strict=True)], schema=state)


def _next_books(assigned: DataFrame, books: list[list[list[int]]]) -> list[list[list[int]]]:
    """Every entry as the mean of its parts, rounded down; unused entries stay. Reads a few sums for each task."""
    sums = assigned.where("sums is not null").select(F.explode("sums").alias("s")).groupBy("s.slot", "s.component", "s.limb").agg(F.sum("s.total").alias("total"))
    totals: dict[tuple[int, int], int] = {}
    for slot, component, limb, total in sums.collect():
        totals[slot, component] = totals.get((slot, component), 0) + (int(total) << 32 * limb)
    return [[[totals[p * 256 + e, c] // totals[p * 256 + e, 0] for c in range(1, len(entry) + 1)] if (p * 256 + e, 0) in totals else entry
             for e, entry in enumerate(book)] for p, book in enumerate(books)]


def compress_vectors(vectors: DataFrame, keep: tuple[str, ...] = ("vec_id",), parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, list[list[list[int]]]]:
    """Codes for all vectors, and the codebooks: part, entry, component.

    `vectors` holds vec_id and vector. Rows whose vector is null, empty, or
    holds null, non-finite or huge (1e140) components take no part, nor do those of another
    length than the vector of the smallest vec_id. Components count as
    floor(scale * x). Vectors are cut into `parts` consecutive parts, equal
    ones if the length allows. The smallest `entries` (at most 256) vec_ids
    give the first codebooks; where an id is repeated, its smallest vector
    does. Rows without vec_id are coded too.

    Returns the columns in `keep`, codes (a byte for each part) and error (the
    squared distance between vector and code, null if it exceeds a long), a
    row for each row that takes part. A table without such rows gives no rows
    and no codebooks. Every round reads the last one's table, writes its own
    below the checkpoint folder and deletes the last one's, so a lost executor
    costs a round at most.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.struct(*keep).alias("kept"), "vec_id", F.col("vector").cast("array<double>").alias("vector"))
    rows = rows.where(usable(F.col("vector")) & (F.size("vector") > 0) & F.forall("vector", lambda x: F.abs(x) < LARGEST))
    smallest = rows.where("vec_id is not null").groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy("vec_id")
    start = [r.vector for r in smallest.limit(1).collect()] or [r.vector for r in rows.select("vector").limit(1).collect()]
    kind = rows.schema["kept"].dataType.simpleString()
    if not start:
        return spark.createDataFrame([], f"kept {kind}, codes binary, error long").select("kept.*", "codes", "error"), []
    size = len(start[0])
    rows = rows.where(F.size("vector") == size)
    first = [r.vector for r in smallest.where(F.size("vector") == size).limit(entries).collect()] or start
    whole_first = whole(np.array(first, float), scale).tolist()
    books = [[[int(x) for x in vector[cut]] for vector in whole_first] for cut in _cuts(size, parts)]
    schema = f"kept {kind}, vector {vectors.schema['vector'].dataType.simpleString()}, {STATE}"
    folder, steps = new_work_dir(spark, "codes"), None
    table = rows.select("kept", F.col("vector").cast(vectors.schema["vector"].dataType).alias("vector"))
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string
    state = to_arrow_schema(_parse_datatype_string(schema))
    for number in range(rounds + 1):
        def assign(batches, books=books, steps=steps):
            return _assigned(batches, books, steps, scale, state.field("kept").type, state)

        table.mapInArrow(assign, schema).write.parquet(f"{folder}/{number}")
        table = spark.read.schema(schema).parquet(f"{folder}/{number}")
        delete_own(spark, f"{folder}/{number - 1}")
        if number < rounds:
            moved = _next_books(table, books)
            steps = [[float(sum((a - b) ** 2 for a, b in zip(old, new, strict=True))) ** 0.5 / ROUNDED for old, new in zip(*pair, strict=True)] for pair in zip(books, moved, strict=True)]
            books = moved
    return table.where("vector is not null").select("kept.*", _first_of_each("close", parts).alias("codes"), "error"), books


def _first_of_each(close: str, parts: int):
    """The first byte of each part's list."""
    width = F.octet_length(close) / parts
    return F.concat(*(F.substring(close, (width * p + 1).cast("int"), F.lit(1)) for p in range(parts)))


def coded_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all `embeddings`, with the error of each and of all with the same label."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "label", F.col("embedding").alias("vector"))
    coded, books = compress_vectors(vectors, ("vec_id", "label"))
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
