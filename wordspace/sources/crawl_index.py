"""The crawl index as JSON lines, read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One capture record of the index (all fields as the index writes them).
INDEX_SCHEMA = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("urlkey", T.StringType()),
    T.StructField("capture_ts", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("mime", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("digest", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("offset", T.LongType()),
    T.StructField("filename", T.StringType()),
    T.StructField("languages", T.StringType()),
])


def read_crawl_index(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines index files (any compression) with :data:`INDEX_SCHEMA`.

    Lines that are not JSON objects come back with null fields and are
    caught by the capture parser's checks.
    """
    return spark.read.schema(INDEX_SCHEMA).option("mode", "PERMISSIVE").json(path)
