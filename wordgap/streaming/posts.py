"""Streaming jobs over landing post files.

The input is a streaming DataFrame of raw lines with the ``tweet_lines``
columns (``source_file, line_no, received_at, raw``), for example
``spark.readStream.schema(...).parquet(landing)``.  Parsing and counting
rules are the batch ones from :mod:`wordgap.plans.posts`, applied per
micro-batch; progress and aggregate state live in the checkpoint folder, so
a job can be stopped and restarted at any point without losing or
double-counting a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordgap.functions.posts import utc_hour
from wordgap.plans.activity import CELL_KEY, CELL_SCHEMA, activity_cells, join_cells
from wordgap.plans.posts import (POST_COLUMNS, count_keywords, original_posts, parse_posts,
                                 quarantine_lines, skipped_lines)
from wordgap.streaming.sinks import batch_writer, current_values

LINE_SCHEMA = "source_file string, line_no bigint, received_at timestamp, raw string"
COUNT_SCHEMA = "word string, n bigint"
HOURLY_SCHEMA = "window_start timestamp, word string, n bigint"


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_keyword_counts(lines: DataFrame, sink: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep keyword counts and the original-post total current.

    A stateful ``groupBy(word)`` in update mode; changed counts go to an
    exactly-once changelog (see :mod:`wordgap.streaming.sinks`).
    """
    counts = count_keywords(original_posts(lines))
    writer = (counts.writeStream.outputMode("update").foreachBatch(batch_writer(sink, ["word"]))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def start_quarantine(lines: DataFrame, sink: str, checkpoint: str,
                     available_now: bool = True, lenient: bool = True) -> StreamingQuery:
    """Append lines that are not usable posts, with a reason, to a Parquet table.

    The file sink records committed files in its own log, so it is
    exactly-once across restarts.
    """
    bad = skipped_lines(lines) if lenient else quarantine_lines(lines)
    writer = (bad.writeStream.outputMode("append").format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def keyword_counts_table(spark: SparkSession, sink: str) -> DataFrame:
    """The current keyword counts written by :func:`start_keyword_counts`."""
    return current_values(spark, sink, COUNT_SCHEMA, ["word"])


def start_hourly_keyword_counts(lines: DataFrame, sink: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Keyword counts per UTC hour of posting; a late line updates its hour.

    No watermark: every hour's state is kept, so lines landing days late
    still count.  The state is one row per (hour, word) with a count.
    """
    originals = original_posts(lines, ("created_at",)).where(F.col("created_at").isNotNull()) \
        .withColumn("window_start", utc_hour("created_at"))
    counts = count_keywords(originals, by=["window_start"])
    writer = (counts.writeStream.outputMode("update").foreachBatch(
                  batch_writer(sink, ["window_start", "word"]))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def hourly_keyword_counts_table(spark: SparkSession, sink: str) -> DataFrame:
    """The current hourly counts written by start_hourly_keyword_counts."""
    return current_values(spark, sink, HOURLY_SCHEMA, ["window_start", "word"])


def start_watermarked_keyword_counts(lines: DataFrame, sink: str, checkpoint: str,
                                     lateness: str = "6 hours",
                                     available_now: bool = True) -> StreamingQuery:
    """Hourly keyword counts that close an hour once the watermark passes it.

    The watermark trails the latest ``created_at`` seen by ``lateness``;
    lines of a closed hour are dropped, and each hour is appended once, when
    it closes, to a Parquet table (exactly-once file sink).  State stays
    bounded by the open hours.
    """
    originals = original_posts(lines, ("created_at",)).where(F.col("created_at").isNotNull()) \
        .withWatermark("created_at", lateness)
    counts = count_keywords(originals.withColumn("hour", F.window("created_at", "1 hour")),
                            by=["hour"])
    out = counts.select(F.col("hour.start").alias("window_start"), "word", "n")
    writer = (out.writeStream.outputMode("append").format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def start_post_ingest(lines: DataFrame, posts_sink: str, quarantine_sink: str,
                      checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Parse landing lines into a posts table and a quarantine, exactly once.

    Two file-sink queries over the same source, each with its own progress
    log below ``checkpoint``.
    """
    posts = parse_posts(lines).select(*POST_COLUMNS)
    q1 = _trigger(posts.writeStream.outputMode("append").format("parquet")
                  .option("path", posts_sink)
                  .option("checkpointLocation", f"{checkpoint}/posts"), available_now).start()
    q2 = start_quarantine(lines, quarantine_sink, f"{checkpoint}/quarantine", available_now,
                          lenient=False)
    return [q1, q2]


def start_posting_sessions(lines: DataFrame, sink: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keep each account's sessions current, late posts included.

    A post counts once, however often its line is delivered: the ids seen stay in
    the state.  Posts are summed up per account and half hour, and the cells that
    changed go to the changelog.  Sessions are joined from the cells when they are
    read, so a late post may extend a session or join two.
    """
    posts = parse_posts(lines, ("post_id", "user_id", "created_at", "is_repost"))
    # A post without an id is itself alone, by its place.
    key = F.coalesce(F.col("post_id").cast("string"), F.concat_ws(":", "source_file", "line_no"))
    cells = activity_cells(posts.withColumn("delivery", key).dropDuplicates(["delivery"]))
    writer = (cells.writeStream.outputMode("update").foreachBatch(batch_writer(sink, CELL_KEY))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def posting_sessions_table(spark: SparkSession, sink: str) -> DataFrame:
    """The current sessions written by :func:`start_posting_sessions`."""
    return join_cells(current_values(spark, sink, CELL_SCHEMA, CELL_KEY))
