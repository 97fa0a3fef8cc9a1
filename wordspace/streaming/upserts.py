"""Keep stored tables current from streams of new rows (upsert by key).

Each micro-batch is merged into a versioned table: per key the row
greatest in the ordering columns wins, over the stored rows and the batch
together.  The merge depends only on the set of rows, so replayed or
reordered batches change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordspace.operators.vectors import with_reason
from wordspace.plans.stores import refresh_article_store
from wordspace.sources.store import VersionedTable
from wordspace.streaming.common import batch_path, run_available


def start_vector_upserts(exports: DataFrame, sink: str, checkpoint: str, dim: int = 100,
                         state_partitions: int | None = None):
    """Validate streamed vector exports, quarantine bad rows, upsert the rest.

    ``sink/served`` is the served table (latest valid vector per word);
    ``sink/quarantine`` holds invalid rows with their reason, per batch.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marked = with_reason(batch.select("vec_id", "word", "vector", "exported_at"), dim).persist()
        (marked.where(F.col("reason").isNotNull()).select("vec_id", "word", "reason")
         .write.mode("overwrite").parquet(batch_path(f"{sink}/quarantine", batch_id)))
        valid = marked.where(F.col("reason").isNull()).select("word", "vec_id", "vector", "exported_at")
        VersionedTable(spark, f"{sink}/served").upsert(valid, "word", ["exported_at", "vec_id"])
        marked.unpersist()

    return run_available(exports.writeStream.foreachBatch(handle), checkpoint, exports.sparkSession,
                         state_partitions)


def start_article_updates(revisions: DataFrame, sink: str, checkpoint: str, state_partitions: int | None = None):
    """Maintain the current-article store from streamed revisions.

    Older revisions arriving late lose the merge; repeats change nothing.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        refresh_article_store(batch.sparkSession, batch, f"{sink}/articles")

    return run_available(revisions.writeStream.foreachBatch(handle), checkpoint, revisions.sparkSession,
                         state_partitions)
