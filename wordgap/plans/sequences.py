"""Word sequences that recur across the lines of a corpus, other words in between allowed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordgap.functions.text import clean_tokens
from wordgap.operators.relational import evaluate_once
from wordgap.operators.word_pairs import in_runs, list_sizes
from wordgap.plans.corpus import corpus_lines
from wordgap.session import checkpointed, job_dir

SUPPORT_PERCENT = 1
MAX_WORDS = 5
MAX_BETWEEN = 2


def _find(numbered: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each key in the rising ``numbered`` ones, and whether it is there."""
    places = np.minimum(np.searchsorted(numbered, keys), len(numbered) - 1)
    return places, numbered[places] == keys


class Sequences:
    """The frequent sequences of one language, numbered within each length.

    A sequence's key is the number of the sequence without its last word times the
    number of words, plus the last word's number.
    """

    def __init__(self, words: list[str]):
        self.words = sorted(words)
        self.texts = [[word] for word in self.words]
        self.keys = [np.arange(len(words))]
        #: For the longest sequences, the number of each without its first word.
        self.rests = np.zeros(len(words), np.int64)

    def add(self, keys: np.ndarray) -> None:
        """Add all frequent sequences of the next length, by rising key."""
        shorter, word = np.divmod(keys, len(self.words))
        self.rests = word if len(self.keys) == 1 else _find(
            self.keys[-1], self.rests[shorter] * len(self.words) + word)[0]
        self.texts = [[*self.texts[i], self.words[w]] for i, w in zip(shorter, word)]
        self.keys.append(keys)

    def longer(self, tokens: pa.ListArray, between: int = MAX_BETWEEN) -> tuple[np.ndarray, np.ndarray]:
        """Keys of sequences of the next length that may be frequent, and how many lines hold each."""
        words = pc.index_in(tokens.flatten(), value_set=pa.array(self.words, pa.string())).fill_null(-1).to_numpy()
        sizes = list_sizes(tokens)
        ends = np.repeat(np.cumsum(sizes), sizes)
        # The sequences found so far, with each place where they may end.
        places = np.flatnonzero(words >= 0)
        found = words[places].astype(np.int64)
        for known in [*self.keys[1:], None]:
            after = places[:, None] + np.arange(1, between + 2)
            fits = after < ends[places][:, None]
            fits[fits] = words[after[fits]] >= 0
            found, after = np.repeat(found, fits.sum(1)), after[fits]
            keys = found * len(self.words) + words[after]
            if known is not None:
                found, frequent = _find(known, keys)
                found, places = np.divmod(np.unique(found[frequent] * len(words) + after[frequent]), len(words))
        if len(self.keys) > 1:
            # Without its first word a frequent sequence is frequent as well.
            frequent = _find(self.keys[-1], self.rests[found] * len(self.words) + words[after])[1]
            keys, after = keys[frequent], after[frequent]
        lines = np.repeat(np.arange(len(sizes)), sizes)[after]
        return np.unique(np.unique(keys * len(sizes) + lines) // len(sizes), return_counts=True)


def _counter(known: dict[str, Sequences]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_runs(batches):
            for lang, sequences in known.items():
                lines = batch.filter(pc.equal(batch.column("lang"), lang))
                if lines.num_rows:
                    keys, counts = sequences.longer(lines.column("tokens"))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(keys), pa.string()), pa.array(keys), pa.array(counts)],
                        names=["lang", "key", "n"])
    return count


def frequent_sequences(lines: DataFrame, percent: float = SUPPORT_PERCENT,
                       max_words: int = MAX_WORDS) -> DataFrame:
    """``lang, words, n_lines, share`` of sequences that ``percent`` of a language's lines hold.

    ``lines`` has ``lang`` and ``tokens``; lines without tokens don't count.  The
    search goes by length: a sequence is counted only if both the sequence without
    its last and that without its first word are frequent.  The frequent ones of each
    length reach the driver and all tasks.  A line of average length has a few
    hundred sequences at most, so with 1 % of lines each there are some ten thousand
    frequent ones, however long the corpus is.
    """
    spark = lines.sparkSession
    folder = job_dir(spark, "token_lines")
    lines.select("lang", "tokens").where(F.size("tokens") > 0).write.parquet(folder)
    lines = spark.read.parquet(folder)
    totals = checkpointed(lines.groupBy("lang").agg(F.count(F.lit(1)).alias("total")))

    def frequent(counts: DataFrame) -> DataFrame:
        return counts.join(F.broadcast(totals), "lang").where(100 * F.col("n_lines") >= percent * F.col("total"))

    words = frequent(lines.select("lang", F.explode(F.array_distinct("tokens")).alias("word"))
                     .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n_lines")))
    known = {row.lang: Sequences(row.words)
             for row in words.groupBy("lang").agg(F.collect_list("word").alias("words")).collect()}
    result = []
    for _ in range(2, max_words + 1):
        found = frequent(lines.mapInArrow(_counter(known), "lang string, key long, n long")
                         .groupBy("lang", "key").agg(F.sum("n").alias("n_lines"))).orderBy("key").collect()
        for lang in list(known):
            rows = [row for row in found if row.lang == lang]
            if not rows:
                del known[lang]
                continue
            known[lang].add(np.array([row.key for row in rows]))
            result += [(lang, text, row.n_lines, row.n_lines / row.total)
                       for text, row in zip(known[lang].texts, rows)]
    return spark.createDataFrame(result, "lang string, words array<string>, n_lines long, share double")


def frequent_word_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of 2 to 5 words in at least 1 % of a language's lines, two others between at most."""
    lines = corpus_lines(spark, tables_dir)
    return frequent_sequences(evaluate_once(lines, ["lang"], [clean_tokens("line").alias("tokens")]))
