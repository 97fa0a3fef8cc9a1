"""Current-article store kept up to date by upserting batches of revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordspace.operators.articles import REVISION_COLUMNS, has_content
from wordspace.sources.store import VersionedTable


def refresh_article_store(spark: SparkSession, revisions: DataFrame, store_dir: str) -> DataFrame:
    """Merge a batch of revisions into the store by ``page_id``.

    Per page the revision with the greatest ``revision_ts`` (ties: greatest
    ``revision_id``) wins over stored and new rows together; ``is_article``
    flags content.  Batches may come in any split and order, and applying a
    batch twice changes nothing.  A stopped run leaves the last committed
    version in place.  Returns the new store.
    """
    rows = revisions.select(*REVISION_COLUMNS, has_content(F.col("markup")).alias("is_article"))
    stored = VersionedTable(spark, store_dir).upsert(rows, "page_id", ["revision_ts", "revision_id"])
    return rows if stored is None else stored
