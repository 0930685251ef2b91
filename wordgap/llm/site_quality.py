"""Judge documents by their own text and by the company they keep.

A classifier over simple measures of the text gives each document a probability
of being good.  Sites add evidence: the share of good documents in a section of
a site is estimated by hierarchical empirical Bayes.  A section with few
documents is drawn towards its site, a site with few towards the whole corpus,
and how strongly follows from how much sites and sections differ.

A document never counts as evidence about itself.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordgap.llm.words import slices, words_of
from wordgap.session import job_dir
from wordgap.sources.tables import read_table

#: Labelled documents that the text classifier is fitted on, at most.
FIT_ROWS = 20_000
KEPT_FROM = 0.5
MEASURES = ("words", "word_length", "distinct", "upper", "digits", "symbols", "bare_symbols",
            "line_feeds")
#: Documents' worth of evidence that a parent level counts for, at least and at most.
_STRENGTH = (2.0, 1000.0)

_KINDS = np.zeros((256, 4), np.int8)
_KINDS[ord("A"):ord("Z") + 1, 0] = 1
_KINDS[ord("0"):ord("9") + 1, 1] = 1
_KINDS[[b for b in range(0x21, 0x7F) if not chr(b).isalnum() and chr(b) not in ".,;:'\"-()"], 2] = 1
_KINDS[0x0A, 3] = 1


class TextModel(NamedTuple):
    """Means and spreads of the measures, and the weights of a logistic model."""

    means: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray


def text_measures(texts: pa.Array) -> np.ndarray:
    """One row of ``MEASURES`` per text; shares are per byte or per word."""
    words = words_of(texts, fold_case=True)
    n_words = np.diff(words.first)
    lengths = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    word_bytes = np.diff(lengths[words.first])
    text_of_word = np.repeat(np.arange(len(n_words)), n_words)
    order = np.lexsort((words.hashes, text_of_word))
    hashes = words.hashes[order]
    again = np.append(False, (hashes[1:] == hashes[:-1]) & (
        text_of_word[1:] == text_of_word[:-1]))[:len(hashes)]
    repeats = np.bincount(text_of_word[again], minlength=len(n_words))
    # Words' own bytes, and the white space after them, belong to their text.
    begins = np.append(words.starts, len(words.data))[words.first[:-1]]
    ends = np.maximum(begins, np.append(words.ends, 0)[words.first[1:] - 1])
    kinds = []
    for kind in _KINDS.T:
        sums = np.concatenate([[0], np.cumsum(kind[words.data], dtype=np.int64)])
        kinds.append((sums[ends] - sums[begins]) / np.maximum(1, ends - begins))
    single = np.bincount(text_of_word[(words.ends - words.starts == 1)
                                      & (_KINDS[words.data[words.starts], 2] > 0)],
                         minlength=len(n_words))
    some = np.maximum(1, n_words)
    return np.column_stack([np.log1p(n_words), word_bytes / some, repeats / some, *kinds[:3],
                            single / some, kinds[3]])


def _design(measures: np.ndarray, model: TextModel) -> np.ndarray:
    scaled = np.clip((measures - model.means) / model.spreads, -8, 8)
    return np.column_stack([np.ones(len(scaled)), scaled, np.abs(scaled)])


def _probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -8, 8)))


def fit_text_model(measures: np.ndarray, good: np.ndarray, penalty: float = 1.0) -> TextModel:
    """Logistic regression by Newton steps; an empty sample gives even odds to all."""
    width = len(MEASURES)
    if not len(good):
        return TextModel(np.zeros(width), np.ones(width), np.zeros(2 * width + 1))
    model = TextModel(np.median(measures, axis=0), measures.std(axis=0) + 1e-3,
                      np.zeros(2 * width + 1))
    x, weights = _design(measures, model), model.weights
    for _ in range(25):
        p = _probability(x @ weights)
        slope = x.T @ (p - good) + penalty * weights
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + penalty * np.eye(len(weights))
        weights = weights - np.linalg.solve(curve, slope)
    return model._replace(weights=weights)


def _by_slices(texts: pd.Series, width: int, of) -> np.ndarray:
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    return np.concatenate([np.zeros((0, width)),
                           *(of(part.column("text")) for part in slices([batch], "text"))])


def labelled_measures(docs: DataFrame, labels: DataFrame,
                      limit: int = FIT_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Measures and quality labels of up to ``limit`` labelled documents."""
    chosen = (labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))
              .where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_by_slices(texts, len(MEASURES), text_measures)))

    rows = (docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
            .select("quality", measure("text").alias("measures")).toPandas())
    measures = np.array(rows.measures.tolist()).reshape(len(rows), len(MEASURES))
    return measures, rows.quality.to_numpy()


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def _strength(groups: DataFrame, total: str, count: str, mean: float) -> float:
    """How many documents' evidence a group's parent is worth, by the method of moments."""
    spread = mean * (1 - mean)
    seen, n_docs, n_groups, own = groups.where(F.col(count) > 1).agg(
        F.sum(F.col(count) * (F.col(total) / F.col(count) - mean) ** 2), F.sum(count),
        F.count("*"), F.sum("squares")).first()
    if not n_groups or n_docs <= n_groups:
        return _STRENGTH[1]
    within = max(own / n_docs - mean**2, 1e-6)
    between = max((seen - n_groups * within) / n_docs, 1e-9)
    return min(max(spread / between, _STRENGTH[0]), _STRENGTH[1])


def judge_documents(docs: DataFrame, labels: DataFrame, site: str = "source",
                    section: str = "lang") -> DataFrame:
    """The probability that each document is good, by its text and its site.

    ``labels`` has ``doc_id`` and ``quality`` (1 or 0).  ``site`` and
    ``section`` name columns of ``docs``; null values form a site or section of
    their own.  ``text_quality`` is the classifier's answer, ``section_quality``
    the share of good documents expected in the section from its other
    documents, ``quality`` both together, and ``kept`` says whether it reaches
    ``KEPT_FROM``.

    Null and empty texts are judged like texts without words; repeated rows are
    each judged.  An empty table gives no rows.
    """
    model = fit_text_model(*labelled_measures(docs, labels))

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        def judge(part: pa.Array) -> np.ndarray:
            return _probability(_design(text_measures(part), model) @ model.weights)[:, None]
        return pd.Series(_by_slices(texts, 1, judge)[:, 0])

    p = F.col("text_quality")
    judged = docs.select(F.col("doc_id").cast("long"), F.col(site).cast("string").alias("site"),
                         F.col(section).cast("string").alias("section"),
                         probability("text").alias("text_quality"))
    folder = job_dir(docs.sparkSession, "site_quality")
    judged.write.parquet(f"{folder}/judged")
    judged = docs.sparkSession.read.parquet(f"{folder}/judged")

    sections = judged.groupBy("site", "section").agg(
        F.sum(p).alias("good"), F.count("*").alias("n"), F.sum(p * p).alias("squares"))
    sites = sections.groupBy("site").agg(F.sum("good").alias("site_good"), F.sum("n").alias(
        "site_n"), F.sum("squares").alias("squares"))
    mean = judged.agg(F.avg(p)).first()[0]
    mean = min(max(0.5 if mean is None else mean, 0.001), 0.999)
    by_site = _strength(sites, "site_good", "site_n", mean)
    by_section = _strength(sections, "good", "n", mean)
    known = (sections.select("site", F.col("section").alias("known_section"), "good", "n")
             .join(sites.select(F.col("site").alias("whole_site"), "site_good", "site_n"),
                   F.col("site").eqNullSafe(F.col("whole_site"))).drop("site"))
    rows = judged.join(known, F.col("site").eqNullSafe(F.col("whole_site"))
                       & F.col("section").eqNullSafe(F.col("known_section")))
    site_share = (F.col("site_good") - p + by_site * mean) / (F.col("site_n") - 1 + by_site)
    share = (F.col("good") - p + by_section * site_share) / (F.col("n") - 1 + by_section)
    odds = _log_odds(p) + _log_odds(share) - math.log(mean / (1 - mean))
    return (rows.withColumn("section_quality", share)
            .withColumn("quality", 1 / (1 + F.exp(-odds)))
            .select("doc_id", "site", "section", "text_quality", "section_quality", "quality",
                    (F.col("quality") >= KEPT_FROM).alias("kept")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, by its text and by its source and language."""
    return judge_documents(read_table(spark, tables_dir, "documents"),
                           read_table(spark, tables_dir, "labels"))
