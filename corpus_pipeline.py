"""Turn raw documents into clean, deduplicated and tokenized training data.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; it is
written as Parquet and read again as the next stage's documents, so a stage
that fails can be run again from the last one's output. All but the last
return the columns they get.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordspace.llm.decontamination import drop_contaminated
from wordspace.llm.jaccard_join import keep_one_of_each_group
from wordspace.llm.line_dedup import drop_repeated_passages
from wordspace.llm.piece_codec import encode_stage
from wordspace.llm.toxicity import drop_toxic
from wordspace.session import new_work_dir
from wordspace.sources.tables import read_table

STAGES = [
    ("drop toxic documents", drop_toxic),
    ("keep one of near duplicates", keep_one_of_each_group),
    ("remove repeated passages", drop_repeated_passages),
    ("drop benchmark leaks", drop_contaminated),
    ("encode as pieces", encode_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`: doc_id, n_tokens, ids and decoded text of what stays."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
