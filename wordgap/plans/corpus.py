"""Corpus statistics over line tables: letters, lines, words and lengths.

The line table is ``bitext_lines`` (``path, lang, pos, line``): one row per
line of a text file.  Cleaning blanks punctuation, lower-cases and splits at
Unicode whitespace; a markup line (holding ``<``) keeps its row with no
tokens.  Counting explodes tokens inside the scan stage and aggregates
partially before the only shuffle, so hot words cost nothing extra.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordgap.functions.text import (NARROW_PUNCTUATION, WIDE_PUNCTUATION, ascii_tokens,
                                    clean_tokens, first_letter)
from wordgap.operators.numbering import dense_index
from wordgap.operators.relational import top_k_per_group
from wordgap.operators.sketches import frequent_items
from wordgap.session import checkpointed, job_dir
from wordgap.sources.files import read_numbered_lines, write_key_counts
from wordgap.sources.results import materialize
from wordgap.sources.tables import BITEXT_LINES, read_table

log = logging.getLogger("wordgap")

LANGUAGES = ("en", "sv")


def corpus_lines(spark: SparkSession, tables_dir: str, spread: bool = True) -> DataFrame:
    """The corpus line table, spread over the cores when it is one split.

    Jobs whose first step is a shuffle of their own (dense numbering) read
    it with ``spread=False``: that shuffle spreads the work already.
    """
    return read_table(spark, tables_dir, BITEXT_LINES, spread=spread)


# ---------------------------------------------------------------- letters

def count_first_letters(lines: DataFrame, text: str = "line", by: list[str] | None = None) -> DataFrame:
    """Tokens (split at space, tab, LF, CR, FF) counted by lower-cased first code point."""
    by = list(by or [])
    tokens = lines.select(*by, F.explode(ascii_tokens(text)).alias("_token"))
    return (tokens.groupBy(*by, first_letter("_token").alias("letter"))
            .agg(F.count(F.lit(1)).alias("n")))


def first_letter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letter counts of every corpus line; also written as ``letter<TAB>n`` part files."""
    run = job_dir(spark, "first_letter_counts")
    counts = materialize(spark, count_first_letters(corpus_lines(spark, tables_dir)),
                         "first_letter_counts", run_dir=run)
    write_key_counts(counts, f"{run}/text", "letter", "n", "\t")
    return counts


def first_letter_counts_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-letter token counts per language."""
    return count_first_letters(corpus_lines(spark, tables_dir), by=["lang"]) \
        .select("lang", "letter", "n")


# ---------------------------------------------------------------- lines

def count_lines_per_language(lines: DataFrame, languages=LANGUAGES) -> DataFrame:
    """One row per language, with every line counted; absent languages give 0.

    A single global aggregate (no shuffle of lines), unpivoted afterwards.
    """
    counts = lines.agg(*[F.count_if(F.col("lang") == lang).alias(lang) for lang in languages])
    stack = ", ".join(f"'{lang}', `{lang}`" for lang in languages)
    return counts.selectExpr(f"stack({len(languages)}, {stack}) as (lang, n_lines)")


def corpus_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per language, blank and markup lines included."""
    return count_lines_per_language(corpus_lines(spark, tables_dir))


# ---------------------------------------------------------------- cleaning

def clean_lines(lines: DataFrame, punctuation: str = WIDE_PUNCTUATION) -> DataFrame:
    """``path, lang, pos, tokens``: one row per input line, markup lines empty."""
    return lines.select("path", "lang", "pos", clean_tokens("line", punctuation).alias("tokens"))


def clean_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the corpus with the wide set, write it, and report the line counts.

    The report (lines read, lines after cleaning) is logged and written as a
    one-row CSV beside the cleaned table; the counts come from the Parquet
    footers of input and output, and a difference fails the job.
    """
    lines = corpus_lines(spark, tables_dir)
    run = job_dir(spark, "clean_corpus")
    cleaned = materialize(spark, clean_lines(lines), "clean_corpus", run_dir=run)
    # Counted on the plain scan: Parquet answers from its footers.
    n_in = read_table(spark, tables_dir, BITEXT_LINES).count()
    n_out = cleaned.count()
    log.info("clean_corpus: %d lines read, %d lines after cleaning", n_in, n_out)
    spark.createDataFrame([(n_in, n_out)], "lines_read bigint, lines_cleaned bigint").coalesce(1) \
        .write.mode("error").option("header", "true").csv(f"{run}/report")
    if n_in != n_out:
        raise RuntimeError(f"cleaning changed the line count: {n_in} -> {n_out}")
    return cleaned


# ---------------------------------------------------------------- words

def corpus_words(lines: DataFrame, punctuation: str = NARROW_PUNCTUATION) -> DataFrame:
    """``lang, word``: one row per cleaned token occurrence."""
    return lines.select("lang", F.explode(clean_tokens("line", punctuation)).alias("word"))


def count_words(lines: DataFrame, punctuation: str = NARROW_PUNCTUATION) -> DataFrame:
    """Occurrences of each cleaned word per language."""
    return corpus_words(lines, punctuation).groupBy("lang", "word") \
        .agg(F.count(F.lit(1)).alias("n"))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every cleaned (narrow set) word per corpus language."""
    return count_words(corpus_lines(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent cleaned words per language, ties by ascending word."""
    counts = count_words(corpus_lines(spark, tables_dir))
    ranked = top_k_per_group(counts, ["lang"], k, [F.col("n").desc(), F.col("word").asc()])
    return ranked.select("lang", "rank", "word", "n")


def sentence_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per (language, cleaned token count)."""
    lines = corpus_lines(spark, tables_dir)
    sized = lines.select("lang", F.size(clean_tokens("line")).cast("int").alias("n_tokens"))
    return sized.groupBy("lang", "n_tokens").agg(F.count(F.lit(1)).alias("n_lines"))


# ---------------------------------------------------------------- numbering

def number_corpus_lines(lines: DataFrame) -> DataFrame:
    """Dense zero-based ``line_no`` per language in (path, pos) order."""
    return dense_index(lines.select("lang", "path", "pos"), ["path", "pos"], "line_no",
                       partition_by=["lang"])


def number_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense zero-based line number per language in (path, pos) order."""
    lines = corpus_lines(spark, tables_dir, spread=False)
    return number_corpus_lines(lines).select("lang", "path", "pos", "line_no")


def import_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Read a corpus of plain text files and number its lines.

    ``folder`` holds files below ``lang=<language>/path=<file name>``.  ``pos``
    is a line's number in its file, ``line_no`` its number within the language
    with the files taken in the order of their paths.  Empty lines count.
    """
    lines = read_numbered_lines(spark, folder, per_file=True, named_by=["lang", "path"])
    files = lines.groupBy("lang", "path").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("lang").orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("lang", "path", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return lines.join(files, ["lang", "path"]).select(
        "lang", "path", F.col("line_no").alias("pos"),
        (F.col("first") + F.col("line_no")).alias("line_no"), "line")


# ---------------------------------------------------------------- approximate

def approx_top_words(spark: SparkSession, tables_dir: str, support: float = 0.001,
                     error: float = 0.0001) -> DataFrame:
    """Words of each language with count >= ``support`` x its token count.

    Estimates come from a mergeable Misra-Gries summary with error below
    ``error`` x N, so every word at or above the support appears, none below
    ``support - error`` does, and each estimate is a lower bound within the
    error.  The corpus is tokenised once: the token totals N come out of the
    same pass as the summaries.
    """
    words = corpus_words(corpus_lines(spark, tables_dir))
    # The merged summaries are small (capacity rows per partition and
    # language), so they are checkpointed and read twice: once for the
    # per-language token totals, once for the estimates.
    summary = checkpointed(
        frequent_items(words, "lang", "word", error * 0.999, with_totals=True))
    totals = summary.where(F.col("word").isNull()).select("lang", F.col("est").alias("_n"))
    est = summary.where(F.col("word").isNotNull())
    return (est.join(F.broadcast(totals), "lang")
            .where(F.col("est") >= (support - error) * F.col("_n"))
            .select("lang", "word", F.col("est").alias("est_n")))


def approx_distinct_words(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct cleaned words per language (1% standard error)."""
    lines = corpus_lines(spark, tables_dir)
    words = lines.select("lang", F.explode_outer(clean_tokens("line")).alias("word"))
    return words.groupBy("lang").agg(F.approx_count_distinct("word", rsd).alias("approx_words"))
