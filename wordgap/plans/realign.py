"""Re-align corpus files by the lengths of their lines, where positions no longer agree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordgap.functions.text import file_name
from wordgap.operators.alignment import KINDS, PENALTY, align_lengths
from wordgap.plans.corpus import corpus_lines

_GROUPS = "file string, group_no long, en_pos array<long>, sv_pos array<long>, cost long"


def _side(lang: str) -> Column:
    """A file's lines in one language, in order: where they stand and how long they are."""
    return F.sort_array(F.collect_list(F.when(F.col("lang") == lang, F.struct("path", "pos", "size"))))


def _groups(sizes: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """Sum of ``sizes`` per group, when each group takes that many."""
    sums = np.r_[0, np.cumsum(sizes)]
    ends = np.cumsum(taken)
    return sums[ends] - sums[ends - taken]


def _lists(values: np.ndarray, taken: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(taken)], pa.int32()), pa.array(values))


def align_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per group of lines, from rows that each hold a file's positions and lengths."""
    kinds = np.array(KINDS)
    for batch in batches:
        for i in range(batch.num_rows):
            en_pos, en_size, sv_pos, sv_size = (
                batch.column(name)[i].values.to_numpy() for name in ("en_pos", "en_size", "sv_pos", "sv_size"))
            found = np.array(align_lengths(en_size, sv_size))
            en, sv = kinds[found].T
            cost = np.abs(_groups(en_size, en) - _groups(sv_size, sv)) + np.where(found > 0, PENALTY, 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.column("file")[i].as_py()] * len(found), pa.string()),
                 pa.array(np.arange(len(found))), _lists(en_pos, en), _lists(sv_pos, sv), pa.array(cost)],
                names=["file", "group_no", "en_pos", "sv_pos", "cost"])


def realign(lines: DataFrame) -> DataFrame:
    """Groups of English and Swedish lines that belong together, for each file name.

    Only lengths and positions are shuffled, not texts.  A file's lines are aligned
    in one task, since each group depends on all before it; see
    :mod:`wordgap.operators.alignment` for what that takes.  File names that only
    one language has are left out.
    """
    sized = lines.select(file_name("path").alias("file"), "lang", "path", "pos",
                         F.char_length("line").cast("long").alias("size"))
    # A stated number of partitions: few bytes are shuffled, but each file takes a while.
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sides = sized.repartition(parts, "file").groupBy("file").agg(_side("en").alias("en"), _side("sv").alias("sv"))
    return sides.where((F.size("en") > 0) & (F.size("sv") > 0)).select(
        "file", *(F.col(f"{lang}.{part}").alias(f"{lang}_{part}")
                  for lang in ("en", "sv") for part in ("pos", "size"))).mapInArrow(align_files, _GROUPS)


def realign_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of 1+1, 1+0, 0+1, 1+2 or 2+1 lines that cost least by length, per file name."""
    return realign(corpus_lines(spark, tables_dir, spread=False))
