"""Exact top-k inner products by block-at-a-time pruning.

Vectors are stored in blocks of similar ones, and each block knows its
largest and smallest value per dimension. Those bound every inner product in
the block, so a query takes the blocks in order of their bounds and stops at
the first whose bound lies below the k-th score found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordspace.session import cut_lineage
from wordspace.sources.tables import read_table

BLOCK = 256
#: Vectors in one shard, which is one task's candidates, and queries in one group.
SHARD, QUERIES = 16_384, 1_024


def quantized(vector: Column, scale: int = 64) -> Column:
    """Each component x as floor(scale * x)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def usable(vector: Column) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


class Blocks:
    """A shard's vectors in blocks, ordered so that a block's vectors point the same way."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        strongest = np.argsort(-np.abs(vectors), axis=1, kind="stable")[:, :3]
        signs = np.take_along_axis(vectors, strongest, 1) < 0
        order = np.lexsort([ids, *(2 * strongest + signs).T[::-1]])
        self.ids, self.vectors = ids[order], vectors[order]
        cuts = np.arange(0, len(ids), BLOCK)
        self.high, self.low = np.maximum.reduceat(self.vectors, cuts), np.minimum.reduceat(self.vectors, cuts)

    def search(self, query_id: int, query: np.ndarray, k: int, floor: int | None) -> list[tuple[int, int]]:
        """The query's best (score, id) here that reach `floor`, ties to smaller ids."""
        bounds = np.where(query > 0, self.high * query, self.low * query).sum(1)
        scores, ids = np.zeros(0, query.dtype), np.zeros(0, np.int64)
        for block in np.argsort(-bounds, kind="stable"):
            if floor is not None and bounds[block] < floor:
                break
            part = slice(block * BLOCK, (block + 1) * BLOCK)
            found = self.vectors[part] @ query
            held = self.ids[part] != query_id
            if floor is not None:
                held &= found >= floor
            scores, ids = np.append(scores, found[held]), np.append(ids, self.ids[part][held])
            best = np.lexsort([ids, -scores])[:k]
            scores, ids = scores[best], ids[best]
            if len(scores) == k:
                floor = scores[-1] if floor is None else max(floor, scores[-1])
        return list(zip(scores.tolist(), ids.tolist(), strict=True))


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Rows as floats if all products are exact in them, else as integers of any size."""
    values = np.stack(vectors.to_numpy())
    largest = max(abs(int(values.max())), abs(int(values.min())))
    return values.astype(np.float64 if largest**2 * values.shape[1] < 1 << 52 else object)


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """Each query's `k` largest integer inner products over all candidates but itself.

    Both tables hold vec_id and vector (array of long, all of one length);
    rows where either is null take no part. Returns query_id, rank from 1,
    vec_id and score; ties go to the smaller vec_id. A query has fewer rows
    only where there are fewer candidates. Repeated rows count once.

    Candidates are dealt into shards and queries into groups. A first pass
    searches one shard for each query, so that its k-th score there already
    prunes most blocks of all other shards.
    """
    def rows(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").alias("vector")).where("vec_id is not null and vector is not null").dropDuplicates(["vec_id"])

    candidates, queries = rows(candidates), rows(queries)
    shards = candidates.count() // SHARD + 1
    groups = queries.count() // QUERIES + 1
    shard, group = (F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in (shards, groups))
    stored = candidates.withColumn("shard", shard)
    asked = queries.withColumn("group", group).withColumn("floor", F.lit(None).cast("long"))

    def search(key: tuple, mine: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(mine) and len(theirs):
            both = _matrix(pd.concat([mine["vector"], theirs["vector"]]))
            blocks = Blocks(theirs["vec_id"].to_numpy(), both[len(mine) :])
            for query_id, query, floor in zip(mine["vec_id"], both, mine["floor"], strict=False):
                found += [(query_id, i, int(s)) for s, i in blocks.search(query_id, query, k, None if pd.isna(floor) else int(floor))]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    def searched(asked: DataFrame, stored: DataFrame) -> DataFrame:
        return (asked.groupBy("group", "shard").cogroup(stored.groupBy("group", "shard"))
                .applyInPandas(search, "query_id long, vec_id long, score long"))

    every_group = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    first = F.pmod("group", F.lit(shards)).cast("int")
    home = cut_lineage(searched(asked.withColumn("shard", first), stored.withColumn("group", every_group).where(first == F.col("shard"))))
    floors = home.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    rest = searched(asked.drop("floor").join(floors, F.col("vec_id") == F.col("query_id"), "left").drop("query_id")
                    .withColumn("shard", every_shard).where(first != F.col("shard")),
                    stored.withColumn("group", every_group).where(first != F.col("shard")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return home.union(rest).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector of `embeddings` with all others."""
    vectors = (read_table(spark, tables_dir, "embeddings").where(usable(F.col("embedding")))
               .select("vec_id", quantized(F.col("embedding")).alias("vector")))
    return top_inner_products(vectors.where("vec_id % 20 = 0"), vectors)
