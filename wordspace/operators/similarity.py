"""Exact nearest-neighbour search between two vector tables, in blocks.

Each side is hashed into blocks, and a block is packed into one row.  Every
pair of blocks is then joined and scored in a task of its own, which reads the
two blocks from where they are stored: no copies are written, so disk use
follows the input although the comparisons grow with both sides.

In single precision a matrix product shows which pairs can be among the ``k``
best of a query row; only those are scored exactly (ties resolved by candidate
key, so the local cut never loses a row the global ranking needs).  A window
over the query key then merges the local lists.

The result is exact; nothing is sampled or capped.  Memory per task is
bounded by the block size, and the work spreads over ``Bq x Bc`` tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest number of rows per block of queries, and of candidates if all pairs are returned.
ROWS_PER_BLOCK = 16384
# Each block of candidates returns its own best for every query, so a search
# for the best takes blocks this many times as large, and writes less.
WIDER = 8
# Pairs looked at together inside a task (bounds the score matrix), and fewest queries among them.
CHUNK_PAIRS = 1 << 22
CHUNK_QUERIES = 128
# Most columns of that matrix whose largest score stands for all of them.
GROUP = 16
# Pairs scored exactly together.
EXACT_PAIRS = 65536

COSINE = "cosine"
DIST2 = "dist2"


def _block_counts(n_q: int, n_c: int, rows_per_block: int, parallelism: int,
                  k: int | None = None) -> tuple[int, int]:
    """Blocks per side.

    About one cell per core.  Among splits with that many cells, the one
    that moves the fewest bytes: every candidate block reads each query row
    once and returns up to ``k`` local results for it, every query block
    reads each candidate row once, so ``Bq / Bc`` follows
    ``n_q (1 + k / 20) / n_c`` (vectors of ~100 doubles against ~40-byte
    result rows).  No block exceeds ``rows_per_block`` rows; candidate blocks
    may be ``WIDER`` times as large if there is a ``k``.
    """
    n_q, n_c = max(1, n_q), max(1, n_c)
    cells = max(1, parallelism)
    weight = 1.0 + (k if k is not None else n_c) / 20.0
    bq = int(round(math.sqrt(cells * n_q * weight / n_c)))
    bq = max(math.ceil(n_q / rows_per_block), min(n_q, max(1, bq)))
    bc = max(math.ceil(n_c / (rows_per_block * (WIDER if k else 1))), min(n_c, max(1, int(round(cells / bq)))))
    return bq, bc


def _sum_in_order(products: np.ndarray) -> np.ndarray:
    """Sum over the last axis, added first element to last, so the double
    result does not depend on a library's summation order."""
    acc = products[..., 0].copy()
    for j in range(1, products.shape[-1]):
        acc += products[..., j]
    return acc


def _lengths(vectors: np.ndarray) -> np.ndarray:
    """Length of each vector in double precision, for a few vectors at once."""
    return np.concatenate([np.sqrt((vectors[i:i + 4096].astype(np.float64) ** 2).sum(axis=1)) for i in range(0, len(vectors), 4096)])


def _can_be_best(q: np.ndarray, c: np.ndarray, margin: np.ndarray, k: int, slack: np.ndarray) -> np.ndarray:
    """Places in the matrix of all pairs that can be among their row's ``k`` nearest.

    ``q @ c`` gives a lower bound of each pair's closeness, up to a part that
    is the same for the whole row; a pair is closer by its column's ``margin``
    at most.  So the ``k``-th largest bound of a row, less its ``slack``,
    excludes no pair that can reach it.  It is taken from the largest of each
    of many groups of columns, which can only make it lower, and only groups
    that reach it are looked at pair by pair.
    """
    close, n = q @ c, c.shape[1]
    step = max(1, min(GROUP, n // (8 * k)))
    groups = n // step
    grouped, margins = close[:, :groups * step].reshape(len(q), step, groups), margin[:groups * step].reshape(step, groups)
    largest = grouped.max(axis=1)
    reach = (np.partition(largest, groups - k, axis=1)[:, groups - k] - slack).astype(np.float32)
    row, group = np.nonzero(largest + margins.max(axis=0) >= reach[:, None])
    hit, part = np.nonzero(grouped[row, :, group] + margins.T[group] >= reach[row, None])
    left_row, left = np.nonzero(close[:, groups * step:] + margin[groups * step:] >= reach[:, None])
    return np.concatenate([row[hit] * n + part * groups + group[hit], left_row * n + groups * step + left])


def _best_pairs(qv: np.ndarray, excluded: list | None, cv: np.ndarray, keys: list, k: int | None,
                metric: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Query rows, candidate rows and scores of each query's best ``k`` candidates.

    ``keys`` are the candidates' keys in ascending order, ``excluded`` lists
    keys for each query.  With ``k=None`` every pair is returned.
    """
    q_norm, c_norm = _lengths(qv), _lengths(cv)
    usable_q, usable = ((np.isfinite(n) & ((n > 0) | (metric != COSINE))).nonzero()[0] for n in (q_norm, c_norm))
    n = len(usable)
    if n == 0 or len(usable_q) == 0:
        return
    longest = max(q_norm[usable_q].max(), c_norm[usable].max()) or 1.0
    q_unit, c_unit = (q_norm, c_norm) if metric == COSINE else (np.full(len(qv), longest), np.full(len(cv), longest))
    # In single precision, 2 q.c - |c|^2 ranks as the distance does. Its error is below error (|q|^2 + |c|^2).
    error = (cv.shape[1] + 17) * 2.0 ** -23
    c_squares = (c_norm[usable] / c_unit[usable]) ** 2
    c_small = np.empty((cv.shape[1] + 1, n), np.float32)
    for i in range(0, n, 4096):
        few = usable[i:i + 4096]
        c_small[:-1, i:i + 4096] = (cv[few] / (c_unit[few, None] / 2)).T
    c_small[-1] = -c_squares * (1 + error)
    margin = (2 * error * c_squares).astype(np.float32)
    place = {keys[j]: i for i, j in enumerate(usable)} if excluded is not None else {}
    size = max(CHUNK_QUERIES if k else 1, CHUNK_PAIRS // n)
    for start in range(0, len(usable_q), size):
        part = usable_q[start:start + size]
        left_out = [(r, place[key]) for r, i in enumerate(part) for key in set(excluded[i] if excluded is not None and excluded[i] is not None else ()) if key in place]
        # Excluded pairs may take places among the nearest: look for more.
        wanted = n if k is None else k + (int(np.bincount([r for r, _ in left_out]).max()) if left_out else 0)
        if wanted >= n:
            pairs = np.arange(len(part) * n)
        else:
            # Cosines are rounded to 6 places, so one may be lower by that much and still tie.
            q_small = np.ones((len(part), len(c_small)), np.float32)
            q_small[:, :-1] = qv[part] / q_unit[part, None]
            slack = 2 * error * (q_norm[part] / q_unit[part]) ** 2 + (2.1e-6 if metric == COSINE else 1e-30)
            pairs = _can_be_best(q_small, c_small, margin, wanted, slack)
        if left_out:
            pairs = pairs[~np.isin(pairs, [r * n + j for r, j in left_out])]
        rows, cols = part[pairs // n], usable[pairs % n]
        score = np.empty(len(pairs))
        for i in range(0, len(pairs), EXACT_PAIRS):
            few = slice(i, i + EXACT_PAIRS)
            a, b = qv[rows[few]].astype(np.float64), cv[cols[few]].astype(np.float64)
            if metric == COSINE:
                score[few] = np.round(_sum_in_order(a * b) / (q_norm[rows[few]] * c_norm[cols[few]]), 6)
            else:
                score[few] = _sum_in_order((a - b) ** 2)
        if k is not None:
            order = np.lexsort((cols, -score if metric == COSINE else score, rows))
            rows, cols, score = rows[order], cols[order], score[order]
            keep = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
            rows, cols, score = rows[keep], cols[keep], score[keep]
        yield rows, cols, score


def _cell_function(k: int | None, metric: str, key_type: str):
    """The pandas function run on one (query block, candidate block) cell."""

    def run(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        outs = [pd.DataFrame({"_q": pd.Series([], dtype=object if key_type == "string" else "int64"),
                              "_c": pd.Series([], dtype=object),
                              "score": pd.Series([], dtype="float64")})]
        if q.empty or c.empty:
            return outs[0]
        c = c.sort_values("_c", kind="stable")
        q_keys, c_keys = q["_q"].to_numpy(), c["_c"].to_numpy()
        excluded = q["_x"].tolist() if "_x" in q.columns else None
        for rows, cols, score in _best_pairs(np.stack(q["_qv"].to_numpy()), excluded, np.stack(c["_cv"].to_numpy()), c_keys, k, metric):
            outs.append(pd.DataFrame({"_q": q_keys[rows], "_c": c_keys[cols], "score": score}))
        return pd.concat(outs[1:] or outs, ignore_index=True)

    return run


def _packed(rows: DataFrame, blocks: int, key: str, name: str) -> DataFrame:
    """The rows in ``blocks`` partitions by ``key``, each packed into one row in order of ``key``."""
    def pack(batches):
        sink, writer = pa.BufferOutputStream(), None
        for batch in batches:
            writer = writer or pa.ipc.new_stream(sink, batch.schema)
            writer.write_batch(batch)
        if writer:
            writer.close()
            yield pa.record_batch([pa.array([sink.getvalue().to_pybytes()], pa.binary())], [name])

    return rows.repartition(blocks, key).sortWithinPartitions(key).mapInArrow(pack, f"{name} binary").persist()


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def blocked_scores(queries: DataFrame, candidates: DataFrame, k: int | None,
                   metric: str = COSINE, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Score query rows against candidate rows, keeping each cell's top ``k``.

    ``queries``: ``_q`` (key), ``_qv`` (vector) and optionally ``_x``
    (candidate keys to exclude).  ``candidates``: ``_c`` (string key),
    ``_cv`` (vector).  Returns ``(_q, _c, score)``: cosine rounded to 6
    places, or the squared Euclidean distance.  With ``k=None`` every pair is
    returned.  Both inputs are read twice (their sizes, then the cells), so
    pass stored or cached tables when their plans are expensive.
    """
    spark = queries.sparkSession
    n_q = queries.count()
    n_c = candidates.count()
    out_schema = T.StructType([
        T.StructField("_q", queries.schema["_q"].dataType),
        T.StructField("_c", T.StringType()),
        T.StructField("score", T.DoubleType())])
    if n_q == 0 or n_c == 0:
        return spark.createDataFrame([], out_schema)
    bq, bc = _block_counts(n_q, n_c, rows_per_block, spark.sparkContext.defaultParallelism, k)
    qcols = ["_q", "_qv"] + (["_x"] if "_x" in queries.columns else [])
    q = _packed(queries.select(*qcols), bq, "_q", "q")
    c = _packed(candidates.select("_c", "_cv"), bc, "_c", "c")

    def score(batches):
        for batch in batches:
            for blocks in zip(*batch.columns, strict=True):
                of_q, of_c = (pa.ipc.open_stream(block.as_buffer()).read_all() for block in blocks)
                if not of_q.num_rows or not of_c.num_rows:
                    continue
                excluded = of_q["_x"].to_pylist() if "_x" in of_q.column_names else None
                q_keys, c_keys = of_q["_q"].combine_chunks(), of_c["_c"].combine_chunks()
                for rows, cols, scores in _best_pairs(_vectors(of_q["_qv"]), excluded, _vectors(of_c["_cv"]), c_keys.to_pylist(), k, metric):
                    yield pa.record_batch([q_keys.take(pa.array(rows)), c_keys.take(pa.array(cols)), pa.array(scores)], ["_q", "_c", "score"])

    # Pairs of blocks, not of rows; neither side goes through the driver.
    return q.hint("shuffle_replicate_nl").crossJoin(c).mapInArrow(score, out_schema)


def top_k(queries: DataFrame, candidates: DataFrame, k: int, metric: str = COSINE,
          rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Exact top ``k`` candidates per query row: ``(_q, rank, _c, score)``.

    Ranking is by score (cosine descending, distance ascending), ties by
    candidate key ascending.
    """
    if k <= 0:
        spark = queries.sparkSession
        return spark.createDataFrame([], T.StructType([
            T.StructField("_q", queries.schema["_q"].dataType), T.StructField("rank", T.IntegerType()),
            T.StructField("_c", T.StringType()), T.StructField("score", T.DoubleType())]))
    local = blocked_scores(queries, candidates, k, metric, rows_per_block)
    order = F.desc("score") if metric == COSINE else F.asc("score")
    w = Window.partitionBy("_q").orderBy(order, F.asc("_c"))
    return (local.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("_q", "rank", "_c", "score"))


def word_table(vectors: DataFrame, key: str = "word", vector: str = "vector") -> DataFrame:
    """Rename a ``(word, vector)`` table to the candidate layout."""
    return vectors.select(F.col(key).alias("_c"), F.col(vector).alias("_cv"))
