"""Exact token totals for every context limit from one length histogram.

Documents are counted by encoded length.  Sums over the histogram, taken from
the longest length down, answer how many documents exceed a limit, how many
tokens remain when each document is cut at the limit, and which length a given
share of documents stays under.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordgap.llm.token_ids import token_ids, tokenizer_path
from wordgap.llm.words import slices
from wordgap.session import checkpointed
from wordgap.sources.tables import read_table

#: Lengths summed by one window; the sums of whole spans are joined on.
_SPAN = 4096


def length_histogram(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Documents per encoded length, as ``n_tokens`` and ``n_docs``.

    Only ``text`` is read.  Null and empty texts have length 0; repeated rows
    count once each; an empty table gives no rows.
    """
    path = tokenizer_path(tokenizer_file)

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_ids(path).count
        for batch in slices(batches, "text"):
            found = np.array([count(text.as_py()) for text in batch.column("text")], np.int64)
            n_tokens, n_docs = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(n_tokens), pa.array(n_docs)],
                                             names=["n_tokens", "n_docs"])

    counted = docs.select("text").mapInArrow(lengths, "n_tokens long, n_docs long")
    return counted.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))


def totals_by_limit(histogram: DataFrame) -> DataFrame:
    """Add sums over longer and equal lengths to each length of a histogram.

    Taking a row's ``n_tokens`` as the context limit: ``docs_at_least`` and
    ``tokens_at_least`` cover the documents of that length or more,
    ``truncated_tokens`` is the corpus size with each document cut at the
    limit, and ``share_within`` the share of documents that fit.  Limits
    between two lengths follow from the next longer row.
    """
    tokens = F.col("n_tokens") * F.col("n_docs")
    spans = histogram.withColumn("span", F.floor(F.col("n_tokens") / _SPAN))
    totals = spans.groupBy("span").agg(F.sum("n_docs").alias("span_docs"),
                                       F.sum(tokens).alias("span_tokens"))
    after = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    longer = totals.select(
        "span",
        F.coalesce(F.sum("span_docs").over(after), F.lit(0)).alias("longer_docs"),
        F.coalesce(F.sum("span_tokens").over(after), F.lit(0)).alias("longer_tokens"),
        F.sum("span_docs").over(Window.partitionBy()).alias("all_docs"),
        F.sum("span_tokens").over(Window.partitionBy()).alias("all_tokens"))
    within = (Window.partitionBy("span").orderBy(F.desc("n_tokens"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    at_least = spans.join(longer, "span").select(
        "n_tokens", "n_docs", "all_docs", "all_tokens",
        (F.col("longer_docs") + F.sum("n_docs").over(within)).alias("docs_at_least"),
        (F.col("longer_tokens") + F.sum(tokens).over(within)).alias("tokens_at_least"))
    return at_least.select(
        "n_tokens", "n_docs", "docs_at_least", "tokens_at_least",
        (F.col("all_tokens") - F.col("tokens_at_least")
         + F.col("n_tokens") * F.col("docs_at_least")).alias("truncated_tokens"),
        (1 - (F.col("docs_at_least") - F.col("n_docs")) / F.col("all_docs")).alias("share_within"))


def length_quantile(totals: DataFrame, share: float) -> DataFrame:
    """The smallest length that at least ``share`` of the documents stay within."""
    return totals.where(F.col("share_within") >= share).agg(F.min("n_tokens").alias("n_tokens"))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals of all documents for every context limit."""
    # Written once, as the totals read it twice and texts take long to encode.
    histogram = checkpointed(length_histogram(read_table(spark, tables_dir, "documents")))
    return totals_by_limit(histogram)
