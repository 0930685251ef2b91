"""When words surge and when accounts are active."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordgap.plans.posts import earliest_copy, original_posts, parse_posts, raw_lines
from wordgap.session import checkpointed

HOUR_US = 3_600_000_000
LN2 = math.log(2)

# ---------------------------------------------------------------- bursts


def burst_runs(hours: np.ndarray, posts: np.ndarray, all_hours: np.ndarray, sums: np.ndarray,
               span: int) -> list[tuple[int, int, int, float]]:
    """``first hour, last hour, posts, weight`` of each burst of one word.

    ``hours`` (rising) and ``posts`` say when posts hold the word; ``sums`` are
    running totals of all posts over ``all_hours``, and ``span`` is the number of
    hours that the posts cover.  With p the word's share of all posts, an hour of r
    posts with the word among m costs r ln 2 - m ln(1 + p) less in a burst than when
    calm, and each burst costs ln(span) to start.  Only hours with the word can gain,
    so bursts start and end there, and the others are summed up between them.
    """
    until = sums[np.searchsorted(all_hours, hours, "right")]
    rate = math.log1p(posts.sum() / sums[-1])
    start_cost = math.log(span)
    # The best labelling so far that ends calm, and the best that ends in a burst.  Of
    # equal gains, the one with fewer burst hours counts as better.
    calm, burst = (0.0, 0, None), None
    before = 0
    for i, (hour, r, total) in enumerate(zip(hours.tolist(), posts.tolist(), until.tolist())):
        own = total - sums[np.searchsorted(all_hours, hour)]
        begun = (calm[0] - start_cost + r * LN2 - own * rate, calm[1] - 1, (i, i, calm[2]))
        if burst is not None:
            first, _, earlier = burst[2]
            gone_on = (burst[0] + r * LN2 - (total - before) * rate,
                       burst[1] - (hour - int(hours[i - 1])), (first, i, earlier))
            begun = max(begun, gone_on, key=lambda state: state[:2])
        burst, before = begun, total
        calm = max(calm, burst, key=lambda state: state[:2])
    runs, chain = [], calm[2]
    while chain:
        first, last, chain = chain
        n = int(posts[first:last + 1].sum())
        seen = until[last] - sums[np.searchsorted(all_hours, hours[first])]
        runs.append((int(hours[first]), int(hours[last]), n, float(n * LN2 - seen * rate)))
    return runs[::-1]


def find_bursts(originals: DataFrame) -> DataFrame:
    """``word, burst_start, burst_end, n_posts, weight`` from ``created_at`` and ``tokens`` of posts.

    A word in so few posts that it can't pay for one burst is left out before its
    hours are gathered; at a month's length that is under ten posts.  The number of
    posts per hour, one row for each hour of the time covered, reaches every task.
    """
    hourly = checkpointed(originals.where("created_at is not null").select(
        F.floor(F.unix_micros("created_at") / HOUR_US).alias("hour"), F.array_distinct("tokens").alias("words")))
    totals = hourly.groupBy("hour").agg(F.count(F.lit(1)).alias("n")).orderBy("hour").collect()
    schema = "word string, burst_start timestamp, burst_end timestamp, n_posts long, weight double"
    if not totals:
        return originals.sparkSession.createDataFrame([], schema)
    all_hours = np.array([row.hour for row in totals])
    sums = np.r_[0, np.cumsum([row.n for row in totals])]
    span = int(all_hours[-1] - all_hours[0]) + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, hours, posts in zip(*(batch.column(name) for name in ("word", "hours", "posts"))):
                rows += [(word.as_py(), *run) for run in burst_runs(
                    hours.values.to_numpy(), posts.values.to_numpy(), all_hours, sums, span)]
            columns = [list(column) for column in zip(*rows)] or [[]] * 5
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, kinds)],
                names=["word", "first", "last", "n_posts", "weight"])

    counts = hourly.select("hour", F.explode("words").alias("word")).groupBy(
        "word", "hour").agg(F.count(F.lit(1)).alias("n"))
    words = counts.groupBy("word").agg(
        F.sort_array(F.collect_list(F.struct("hour", "n"))).alias("counts"), F.sum("n").alias("n")).where(
        F.col("n") * LN2 >= math.log(span) - 1e-9)
    found = words.select("word", F.col("counts.hour").alias("hours"), F.col("counts.n").alias("posts")) \
        .mapInArrow(find, "word string, first long, last long, n_posts long, weight double")
    return found.select("word", *(F.timestamp_micros(F.col(name) * HOUR_US).alias(alias) for name, alias in (
        ("first", "burst_start"), ("last", "burst_end"))), "n_posts", "weight")


def word_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hours in which a word is clearly more frequent in original posts than usual."""
    return find_bursts(original_posts(raw_lines(spark, tables_dir), ("created_at",)))


# ---------------------------------------------------------------- sessions

#: Posts at most this many seconds apart belong to one session.
SESSION_GAP = 1800
CELL_KEY = ["user_id", "cell"]
CELL_SCHEMA = ("user_id bigint, cell bigint, session_start timestamp, session_end timestamp, "
               "n_posts bigint, n_reposts bigint")


def activity_cells(posts: DataFrame) -> DataFrame:
    """Posts summed up per account and half hour.

    Posts in one such cell always share a session.  Cells add up in any order, and
    an account has no more of them than the time covered has half hours.
    """
    cell = F.floor(F.unix_seconds("created_at") / SESSION_GAP).alias("cell")
    return posts.where("user_id is not null and created_at is not null").groupBy("user_id", cell).agg(
        F.min("created_at").alias("session_start"), F.max("created_at").alias("session_end"),
        F.count(F.lit(1)).alias("n_posts"), F.count_if("is_repost").alias("n_reposts"))


def join_cells(cells: DataFrame) -> DataFrame:
    """Sessions from cells: neighbours join when the gap between their posts is short enough."""
    by_time = Window.partitionBy("user_id").orderBy("cell")
    gap = F.unix_seconds("session_start") - F.unix_seconds(F.lag("session_end").over(by_time))
    opens = F.when(gap <= SESSION_GAP, 0).otherwise(1)
    numbered = cells.withColumn("opens", opens).withColumn("number", F.sum("opens").over(by_time))
    return numbered.groupBy("user_id", "number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("n_posts").alias("n_posts"), F.sum("n_reposts").alias("n_reposts")).drop("number")


def posting_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's posts in sessions: a pause of over 30 minutes starts a new one."""
    posts = parse_posts(raw_lines(spark, tables_dir), ("post_id", "user_id", "created_at", "is_repost"))
    return join_cells(activity_cells(earliest_copy(posts, "post_id")))
