"""Current articles of a wiki dump: latest revision per page, content check,
plain text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordspace.functions.text import article_plain_text

REVISION_COLUMNS = ["page_id", "revision_id", "title", "ns", "redirect_title", "revision_ts", "markup"]


def has_content(markup: Column) -> Column:
    """Non-null markup holding a non-white-space character."""
    return F.coalesce(markup.rlike("\\S"), F.lit(False))


def current_revisions(revisions: DataFrame) -> DataFrame:
    """The latest revision of every page: greatest ``revision_ts``, ties by
    greatest ``revision_id``.

    ``max_by`` is combined map-side, so a page with very many revisions (a
    scratch page) sends one row per map task into the shuffle.  Exact
    repeats of a revision cannot change the result.
    """
    cols = [c for c in REVISION_COLUMNS if c != "page_id"]
    latest = F.max_by(F.struct(*cols), F.struct("revision_ts", "revision_id"))
    return (revisions.groupBy("page_id").agg(latest.alias("r"))
            .select("page_id", *[F.col(f"r.{c}").alias(c) for c in cols]))


def article_filter(revisions: DataFrame) -> DataFrame:
    """Current revisions whose markup has content (namespaces and redirects kept)."""
    return current_revisions(revisions).where(has_content(F.col("markup"))).select(
        "page_id", "revision_id", "title", "ns", "redirect_title", "markup")


def article_text(articles: DataFrame) -> DataFrame:
    """``(page_id, text)``: the title, a line break, then the plain body."""
    return articles.select("page_id", article_plain_text(F.col("title"), F.col("markup")).alias("text"))


def article_count(revisions: DataFrame) -> DataFrame:
    """Rows, distinct revisions, distinct pages, current articles and the
    redirects among them, as one row."""
    names = ["n_rows", "n_revisions", "n_pages", "n_articles", "n_redirects"]
    totals = revisions.agg(F.count("*").alias("n_rows"), F.countDistinct("revision_id").alias("n_revisions"))
    # Only the two flags are shuffled, not the markup.
    flags = F.struct(has_content(F.col("markup")).alias("content"), F.col("redirect_title").isNotNull().alias("redirect"))
    latest = revisions.groupBy("page_id").agg(F.max_by(flags, F.struct("revision_ts", "revision_id")).alias("r"))
    current = latest.agg(
        F.count("*").alias("n_pages"), F.count_if("r.content").alias("n_articles"),
        F.count_if(F.col("r.content") & F.col("r.redirect")).alias("n_redirects"))

    def widen(df):
        return df.select(*[(F.col(n) if n in df.columns else F.lit(None)).cast("bigint").alias(n) for n in names])

    # Two one-row aggregates side by side, without a join.
    return widen(totals).unionByName(widen(current)).agg(*[F.max(n).alias(n) for n in names])


def article_store_rows(revisions: DataFrame) -> DataFrame:
    """Current revision of every page with ``is_article`` (pages without
    content are kept and flagged)."""
    return current_revisions(revisions).withColumn("is_article", has_content(F.col("markup")))
