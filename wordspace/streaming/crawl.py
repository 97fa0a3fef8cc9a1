"""Streaming crawl ingest: de-duplicated captures and running word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordspace.functions.text import tokenize
from wordspace.operators.crawl import CAPTURE_COLUMNS, page_text, parse_captures
from wordspace.sources.store import VersionedTable
from wordspace.streaming.common import run_available


def start_capture_dedup(index: DataFrame, sink: str, checkpoint: str, tolerance: str = "1 hour",
                        state_partitions: int | None = None):
    """Parse streamed index rows; write captures once per ``capture_id``.

    Repeated rows carry the same capture time, so de-duplication keeps state
    only within the watermark.  Unparsable rows go to ``sink/quarantine``.
    Returns the two started queries (captures, quarantine).
    """
    parsed = parse_captures(index)
    good = (parsed.where(F.col("problem").isNull())
            .withWatermark("capture_time", tolerance)
            .dropDuplicatesWithinWatermark(["capture_id"])
            .select(*CAPTURE_COLUMNS))
    bad = parsed.where(F.col("problem").isNotNull()).select("capture_id", "url", "problem")
    q1 = run_available(good.writeStream.format("parquet").option("path", f"{sink}/captures"),
                       f"{checkpoint}/captures", index.sparkSession, state_partitions)
    q2 = run_available(bad.writeStream.format("parquet").option("path", f"{sink}/quarantine"),
                       f"{checkpoint}/quarantine", index.sparkSession, state_partitions)
    return q1, q2


def start_word_counts(pages: DataFrame, sink: str, checkpoint: str, domain: str = "example.org",
                      lang: str = "en", tolerance: str = "1 hour", state_partitions: int | None = None):
    """Running token counts of the crawled pages kept for training.

    Each capture counts once (copies share ``fetched_at``; de-duplication
    state lives within the watermark).  Updated counts of each micro-batch
    replace the stored ones by word.
    """
    texts = page_text(pages.withWatermark("fetched_at", tolerance), domain, lang, keep=("fetched_at",))
    distinct = (texts.select("capture_id", "fetched_at", tokenize(F.col("text")).alias("tokens"))
                .dropDuplicatesWithinWatermark(["capture_id"]))
    counts = distinct.select(F.explode("tokens").alias("word")).groupBy("word").agg(F.count("*").alias("n"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("word", "n").persist()  # read twice, and counted only once
        VersionedTable(batch.sparkSession, f"{sink}/counts").upsert(changed, "word", ["n"])
        changed.unpersist()

    return run_available(counts.writeStream.outputMode("update").foreachBatch(handle), checkpoint,
                         pages.sparkSession, state_partitions)
