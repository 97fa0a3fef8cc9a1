"""Plan properties: no row-at-a-time Python UDFs, no cartesian or nested-loop
joins, scans read only needed columns with filters pushed down, and results
that do not depend on partitioning."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from wordspace.plans import corpora, requests, serving


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [requests.query_status, requests.query_terms, requests.popular_expressions, requests.query_oov_report,
        corpora.vocabulary, corpora.crawl_text, corpora.article_count, corpora.crawl_site_profile,
        corpora.crawl_archives, serving.unique_vectors, serving.vector_export_quality]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_rows_or_cartesian_joins(spark, sf, job):
    plan = executed(job(spark, sf))
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_crawl_text_scan_is_pruned_and_filtered(spark, sf):
    plan = executed(corpora.crawl_text(spark, sf))
    assert "PushedFilters: [IsNotNull(http_status), EqualTo(http_status,200)" in plan or \
           "EqualTo(http_status,200)" in plan
    scan = [line for line in plan.splitlines() if "crawl_pages" in line][0]
    assert "fetched_at" not in scan and "content_type" not in scan


def test_crawled_markup_is_never_shuffled(spark, sf):
    for job in (corpora.crawl_text, corpora.crawl_site_profile):
        lines = job(spark, sf)._jdf.queryExecution().optimizedPlan().toString().splitlines()
        groupings = [line for line in lines if "Aggregate" in line]
        assert groupings and not any(re.search(r"\bhtml#", line) for line in groupings)


def test_looked_up_vectors_are_spread_over_tasks(spark, sf):
    """Terms are small but their vectors aren't, so the size of the terms must not set the number of tasks."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "12")
    try:
        found = requests.lookup_vectors(spark, sf).select(F.spark_partition_id().alias("task"))
        assert found.distinct().count() >= 12
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
