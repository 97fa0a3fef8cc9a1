"""Stored tables that are kept up to date by upserts, and a result cache.

A table's rows are dealt into buckets by key.  A version lives in
``<root>/v=<n>`` and holds only the buckets that its upsert touched; the
current table is the latest copy of each bucket.  A version counts once its
``_SUCCESS`` marker exists, so a stopped writer leaves the table as it was and
a rerun simply writes the version again.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (callers pass only such folders)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (``_SUCCESS`` exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


# Buckets of a new table. An upsert rewrites a bucket if it holds one of its keys.
BUCKETS = 32
# Versions that this process wrote; it deletes no other files.
_written: set[str] = set()


class VersionedTable:
    """A Parquet table that is changed by upserts, bucket by bucket.

    ``buckets`` counts for a new table only; a stored one keeps its number.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def _folders(self, path: str, prefix: str) -> list[str]:
        fs, p = _fs(self.spark, path)
        names = [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def versions(self) -> list[int]:
        """Numbers of all finished versions."""
        found = [int(v) for v in self._folders(self.root, "v=") if v.isdigit()]
        return sorted(v for v in found if committed(self.spark, f"{self.root}/v={v}"))

    def copies(self) -> dict[str, list[int]]:
        """The versions that hold a copy of each bucket, oldest first."""
        found: dict[str, list[int]] = {}
        for version in self.versions():
            for bucket in self._folders(f"{self.root}/v={version}", "bucket="):
                found.setdefault(bucket, []).append(version)
        return found

    def _read(self, latest: dict[str, int]) -> DataFrame | None:
        paths = [f"{self.root}/v={version}/bucket={bucket}" for bucket, version in sorted(latest.items())]
        return self.spark.read.parquet(*paths) if paths else None

    def current(self) -> DataFrame | None:
        """The whole table, or null before its first row."""
        return self._read({bucket: held[-1] for bucket, held in self.copies().items()})

    def upsert(self, batch: DataFrame, key: str, order: list[str]) -> DataFrame | None:
        """Merge a batch by :func:`merge_latest` and return the new table.

        Only buckets that hold a key of the batch are read and written.  Of
        the copies that this process wrote, those no longer current, nor so
        before this upsert, are deleted.
        """
        copies = self.copies()
        buckets = int(next(iter(copies)).split("-of-")[1]) if copies else self.buckets
        bucket = F.concat(F.pmod(F.xxhash64(key), F.lit(buckets)).cast("string"), F.lit(f"-of-{buckets}"))
        touched = {row[0] for row in batch.select(bucket).distinct().collect()}
        if not touched:
            return self.current()
        stored = self._read({b: held[-1] for b, held in copies.items() if b in touched})
        number = max(self.versions(), default=0) + 1
        path = f"{self.root}/v={number}"
        merged = merge_latest(stored, batch, key, order).withColumn("bucket", bucket)
        # Rebalancing splits large buckets over several tasks and files.
        merged.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        _written.add(path)
        for b in touched:
            for version in copies.get(b, [])[:-1]:
                if f"{self.root}/v={version}" in _written:
                    delete_own(self.spark, f"{self.root}/v={version}/bucket={b}")
        return self.current()


def merge_latest(current: DataFrame | None, batch: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Upsert: per ``key`` keep the row greatest in ``order`` over both sides.

    Applying the same batch twice, or batches in any order, gives the same
    table, since the result depends only on the union of the rows.
    """
    rows = batch if current is None else current.unionByName(batch)
    cols = [c for c in rows.columns if c != key]
    best = F.max_by(F.struct(*cols), F.struct(*order))
    return rows.groupBy(key).agg(best.alias("r")).select(key, *[F.col(f"r.{c}").alias(c) for c in cols])


def fingerprint(df: DataFrame) -> str:
    """Order-insensitive content hash of a DataFrame: row count and the sum
    of 64-bit row hashes, computed in one distributed aggregate."""
    row = df.agg(F.count("*").alias("n"),
                 F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("h")).first()
    return f"{row['n']}-{row['h']}"


def load_or_compute(df: DataFrame, params: dict, root: str,
                    compute: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, bool]:
    """Reuse the stored result for this input and parameters, or compute it.

    The result is stored under a key of the input's fingerprint and the
    parameters, so changed input or parameters never reuse a stale result.
    Returns ``(result, reused)``.
    """
    spark = df.sparkSession
    key_text = json.dumps({"input": fingerprint(df), "schema": df.schema.simpleString(),
                           "params": params}, sort_keys=True, default=str)
    key = hashlib.sha256(key_text.encode()).hexdigest()[:24]
    path = f"{root.rstrip('/')}/{key}"
    if committed(spark, path):
        return spark.read.parquet(path), True
    compute(df).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), False
