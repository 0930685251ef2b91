"""Turn a table of documents into packed training sequences.

Each stage takes the documents that the one before it left, and its result is
written to the shared folder and read again, so that a lost executor costs at
most one stage.  From the command line:

    spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordgap.llm.decontamination import without_leaks
from wordgap.llm.near_dedup import without_near_duplicates
from wordgap.llm.packing import pack_documents
from wordgap.llm.substring_dedup import remove_repeated_passages
from wordgap.llm.toxicity import without_toxic
from wordgap.session import job_dir
from wordgap.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that score as toxic; the scores are learnt from ``labels``."""
    return without_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 13 words and more that an earlier document has; no document goes."""
    left = remove_repeated_passages(docs)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        left = left.withColumn("n_chars", F.char_length("text").cast(kind))
    return left.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold most of an item of ``benchmark``."""
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences of 2048."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to the table ``documents``; returns the packed pieces."""
    folder = job_dir(spark, "corpus_pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
