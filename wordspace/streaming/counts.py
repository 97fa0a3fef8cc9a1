"""Request counts per ten-minute window of ask time, with late rows dropped.

A row is late when its ``asked_at`` is more than the allowed lateness
before the greatest ``asked_at`` of all rows logged strictly earlier.  That
running maximum is computed exactly in every micro-batch: per distinct
``logged_at`` the batch's maximum, a prefix maximum over range partitions
(one number per partition comes back to the driver).  Every batch leaves
its last ``logged_at`` with the maxima at and before it, so that requests
logged at the same moment count alike however batches divide them.  Kept rows are stored per batch; the
window counts are distinct counts over all stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordspace.session import cut_lineage
from wordspace.streaming.common import batch_path, read_batches, run_available

KEPT_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()),
                            T.StructField("query_id", T.LongType()),
                            T.StructField("session_id", T.LongType()),
                            T.StructField("asked_at", T.TimestampType())])
LATE_SCHEMA = T.StructType([T.StructField("n_late", T.LongType()),
                            T.StructField("last_logged", T.TimestampType()),
                            T.StructField("asked_at_last", T.TimestampType()),
                            T.StructField("asked_before", T.TimestampType())])


def carried_maxima(history: DataFrame) -> DataFrame:
    """What earlier batches leave: two rows ``logged_at, asked_at`` that stand for all their requests."""
    last = history.agg(F.max(F.struct(*LATE_SCHEMA.names[1:])).alias("s")).select("s.*")
    before = F.struct((F.col("last_logged") - F.expr("INTERVAL 1 MICROSECOND")).alias("logged_at"),
                      F.col("asked_before").alias("asked_at"))
    at = F.struct(F.col("last_logged").alias("logged_at"), F.col("asked_at_last").alias("asked_at"))
    return last.where(F.col("last_logged").isNotNull()).select(F.inline(F.array(before, at)))


def prior_maximum(rows: DataFrame) -> DataFrame:
    """Per distinct ``logged_at``: ``m``, the greatest ``asked_at`` at it, and
    ``prior``, that of the rows with a strictly smaller ``logged_at``."""
    spark = rows.sparkSession
    per_ts = rows.groupBy("logged_at").agg(F.max("asked_at").alias("m"))
    parts = max(1, spark.sparkContext.defaultParallelism)
    ranged = cut_lineage(per_ts.repartitionByRange(parts, "logged_at")
                         .withColumn("_pid", F.spark_partition_id()))
    maxima = sorted((r["_pid"], r["mx"]) for r in
                    ranged.groupBy("_pid").agg(F.max("m").alias("mx")).collect())
    before, running = {}, None
    for pid, mx in maxima:
        before[pid] = running
        running = max((t for t in (running, mx) if t is not None), default=None)
    w = Window.partitionBy("_pid").orderBy("logged_at").rowsBetween(Window.unboundedPreceding, -1)
    local = F.max("m").over(w)
    if before:
        start = F.element_at(F.create_map(*[x for pid, v in before.items()
                                            for x in (F.lit(pid), F.lit(v).cast("timestamp"))]), F.col("_pid"))
    else:
        start = F.lit(None).cast("timestamp")
    return ranged.select("logged_at", F.greatest(local, start).alias("prior"), "m")


def start_count_stream(requests: DataFrame, sink: str, checkpoint: str, lateness_seconds: int = 3600,
                       window: str = "10 minutes", state_partitions: int | None = None):
    """Keep the kept rows and the late-row count of every micro-batch."""
    kept_root, late_root = f"{sink}/kept", f"{sink}/late"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        history = read_batches(spark, late_root, LATE_SCHEMA, before=batch_id)
        rows = batch.select("query_id", "session_id", "asked_at", "logged_at")
        prior = prior_maximum(rows.select("logged_at", "asked_at").unionByName(carried_maxima(history)))
        marked = rows.join(prior.select("logged_at", "prior"), "logged_at").withColumn(
            "late", F.coalesce(F.col("asked_at") < F.col("prior") - F.expr(f"INTERVAL {lateness_seconds} SECONDS"),
                               F.lit(False)))
        marked = cut_lineage(marked)
        (marked.where(~F.col("late"))
         .select(F.window("asked_at", window).start.alias("window_start"), "query_id", "session_id", "asked_at")
         .write.mode("overwrite").parquet(batch_path(kept_root, batch_id)))
        n_late = marked.where("late").count()
        last = prior.agg(F.max(F.struct("logged_at", "m", "prior"))).first()[0] or (None, None, None)
        spark.createDataFrame([(n_late, *last)], LATE_SCHEMA).write.mode("overwrite").parquet(
            batch_path(late_root, batch_id))

    return run_available(requests.writeStream.foreachBatch(handle), checkpoint, requests.sparkSession,
                         state_partitions)


def window_counts(spark: SparkSession, sink: str) -> DataFrame:
    """``window_start, n_queries, n_sessions`` over all kept rows so far."""
    kept = read_batches(spark, f"{sink}/kept", KEPT_SCHEMA)
    return kept.groupBy("window_start").agg(F.countDistinct("query_id").alias("n_queries"),
                                            F.countDistinct("session_id").alias("n_sessions"))


def late_rows(spark: SparkSession, sink: str) -> int:
    """Number of late rows dropped so far."""
    late = read_batches(spark, f"{sink}/late", LATE_SCHEMA)
    return int(late.agg(F.coalesce(F.sum("n_late"), F.lit(0))).first()[0])
