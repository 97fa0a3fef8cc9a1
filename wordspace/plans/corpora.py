"""Jobs that prepare training text: documents, wiki articles and crawled
pages, their tokens, vocabulary and size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordspace.functions import text as T
from wordspace.operators import article_vectors, articles, corpus, crawl
from wordspace.operators.vectors import served_vectors
from wordspace.session import cut_lineage, new_work_dir
from wordspace.sources.crawl_index import read_crawl_index
from wordspace.sources.tables import read_table

# Default crawl site and language of the training corpus.
DEFAULT_DOMAIN = "example.org"
DEFAULT_LANG = "en"


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def split_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of every document split at spaces and line feeds."""
    return _documents(spark, tables_dir).select("doc_id", T.split_text(F.col("text")).alias("pieces"))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trainer tokens of every document, empty tokens dropped."""
    return _documents(spark, tables_dir).select("doc_id", T.tokenize(F.col("text")).alias("tokens"))


def tokenize_keep_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trainer tokens of every document, empty tokens kept in place."""
    return _documents(spark, tables_dir).select(
        "doc_id", T.tokenize_keep_empty(F.col("text")).alias("tokens"))


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stricter letter-only tokens of every document."""
    return _documents(spark, tables_dir).select("doc_id", T.word_tokens(F.col("text")).alias("tokens"))


def vocabulary(spark: SparkSession, tables_dir: str, min_count: int = corpus.MIN_COUNT) -> DataFrame:
    """Tokens of the documents seen at least ``min_count`` times."""
    docs = corpus.tokenized(_documents(spark, tables_dir), ["doc_id"])
    return corpus.vocabulary(docs, min_count)


def _revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wiki_revisions").select(*articles.REVISION_COLUMNS)


def article_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current revision of every page whose markup has content."""
    return articles.article_filter(_revisions(spark, tables_dir))


def article_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, revisions, pages, current articles and redirects of the dump."""
    return articles.article_count(_revisions(spark, tables_dir))


def article_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain text of every current article."""
    return articles.article_text(articles.article_filter(_revisions(spark, tables_dir)))


def crawl_archives(spark: SparkSession, tables_dir: str, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Archive files holding captures of ``domain`` and its subdomains."""
    return crawl.crawl_archives(read_table(spark, tables_dir, "crawl_index"), domain)


def crawl_text(spark: SparkSession, tables_dir: str, domain: str = DEFAULT_DOMAIN,
               lang: str = DEFAULT_LANG) -> DataFrame:
    """Plain text of the fetched pages of ``domain`` in ``lang``."""
    return crawl.crawl_text(read_table(spark, tables_dir, "crawl_pages"), domain, lang)


def crawl_fetch_list(spark: SparkSession, tables_dir: str, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Archive byte ranges of the English pages of ``domain`` that were never fetched."""
    return crawl.fetch_list(read_table(spark, tables_dir, "crawl_index"), read_table(spark, tables_dir, "crawl_pages"), domain)


def crawl_site_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures, fetched pages and English text per crawled host."""
    return crawl.site_profile(read_table(spark, tables_dir, "crawl_index"),
                              read_table(spark, tables_dir, "crawl_pages"))


def training_corpus(spark: SparkSession, tables_dir: str, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Crawled English pages of ``domain`` and current wiki articles:
    ``origin, doc_id, text``."""
    web = crawl.crawl_text(read_table(spark, tables_dir, "crawl_pages"), domain, DEFAULT_LANG).select(
        F.lit("crawl").alias("origin"), F.col("capture_id").alias("doc_id"), "text")
    wiki = articles.article_text(articles.article_filter(_revisions(spark, tables_dir))).select(
        F.lit("wiki").alias("origin"), F.col("page_id").alias("doc_id"), "text")
    return web.unionByName(wiki)


def crawl_training_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Build the combined training text table and write it to ``out_dir``."""
    out_dir = out_dir or new_work_dir(spark, "training-corpus")
    docs = training_corpus(spark, tables_dir, domain)
    docs.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def union_corpora(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wiki articles, crawled pages and the document table as one text set."""
    docs = _documents(spark, tables_dir).select(F.lit("documents").alias("origin"), "doc_id", "text")
    return training_corpus(spark, tables_dir).unionByName(docs)


def corpus_size_report(spark: SparkSession, tables_dir: str,
                       min_count: int = corpus.MIN_COUNT) -> DataFrame:
    """Documents, tokens, distinct words and surviving words per origin and overall."""
    toks = corpus.tokenized(training_corpus(spark, tables_dir), ["origin", "doc_id"])
    return corpus.corpus_size(toks, ["wiki", "crawl"], min_count)


def ingest_crawl_index(spark: SparkSession, index_path: str, out_dir: str | None = None) -> DataFrame:
    """Load JSON-lines crawl index files into a typed capture table.

    Reads with the declared index schema, writes rows whose host or capture
    time cannot be parsed to ``out_dir/quarantine`` with their capture_id and
    reason, and writes one row per distinct capture_id of the other rows to
    ``out_dir/captures``, which it returns.
    """
    out_dir = out_dir or new_work_dir(spark, "captures")
    parsed = crawl.parse_captures(read_crawl_index(spark, index_path))
    parsed.where(F.col("problem").isNotNull()).select("capture_id", "url", "problem").write.mode(
        "overwrite").parquet(f"{out_dir}/quarantine")
    good = parsed.where(F.col("problem").isNull()).drop("problem")
    good.dropDuplicates(["capture_id"]).select(*crawl.CAPTURE_COLUMNS).write.mode("overwrite").parquet(
        f"{out_dir}/captures")
    return spark.read.parquet(f"{out_dir}/captures")


def related_articles(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The five articles closest in meaning to every article, by the vectors of their words."""
    revisions = read_table(spark, tables_dir, "wiki_revisions").select(*articles.REVISION_COLUMNS)
    # Words, titles and the count of articles come from the same texts: store them once.
    current = articles.article_filter(revisions).where("redirect_title is null")
    texts = cut_lineage(current.select("page_id", "title", T.tokenize(T.article_plain_text(F.col("title"), F.col("markup"))).alias("tokens")))
    served = served_vectors(read_table(spark, tables_dir, "word_vectors"))
    found = article_vectors.related_articles(texts.select("page_id", "tokens"), served, n)
    titles = texts.select(F.col("page_id").alias("related_page_id"), F.col("title").alias("related_title"))
    return found.join(titles, "related_page_id").select("page_id", "rank", "related_page_id", "related_title", "similarity")
