"""Join reposts to their originals while both keep arriving.

Every repost gets its row with the batch it arrives in, and a new one should its
original land later, but in time.  What counts is when lines landed, not how files
were grouped into batches.  The posts that later ones may still need are kept in a
changelog (see :mod:`wordgap.streaming.sinks`).  A batch reads only those of the last
days, and each epoch starts with these alone, so older posts are forgotten.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordgap.plans.posts import earliest_copy, parse_posts
from wordgap.session import checkpointed
from wordgap.streaming.sinks import (BATCHES_PER_EPOCH, OPENING, add_batch, batch_writer, current_values,
                                     read_changelog)

#: An original lands at most this long before its repost, or after it.
BEFORE = timedelta(days=7)
AFTER = timedelta(days=1)
KEY = ["source_file", "line_no"]
POST_SCHEMA = ("source_file string, line_no bigint, received_at timestamp, post_id bigint, "
               "user_id bigint, created_at timestamp, repost_of bigint")
RESULT_SCHEMA = ("source_file string, line_no bigint, post_id bigint, user_id bigint, repost_of bigint, "
                 "found boolean, author_id bigint, delay_seconds bigint")


def match_originals(new: DataFrame, known: DataFrame) -> DataFrame:
    """Result rows of all new reposts, and of known ones whose original is new.

    Both tables have the columns of ``POST_SCHEMA``, each post once.  If a post id
    was taken for two posts, the one that landed first is the original.
    """
    posts = new.withColumn("is_new", F.lit(True)).unionByName(known.withColumn("is_new", F.lit(False)))
    originals = posts.where("post_id is not null").select(
        F.col("post_id").alias("repost_of"), F.col("received_at").alias("landed"),
        F.col("user_id").alias("author_id"), F.col("created_at").alias("posted_at"),
        F.col("is_new").alias("by_new"))

    def in_time(repost: Column, original: Column) -> Column:
        return original.between(repost - BEFORE, repost + AFTER)

    reposts = posts.where("repost_of is not null")
    joined = reposts.join(originals, (reposts["repost_of"] == originals["repost_of"])
                          & in_time(F.col("received_at"), F.col("landed")), "left").drop(originals["repost_of"])
    first = F.min(F.when(F.col("landed").isNotNull(), F.struct("landed", "author_id", "posted_at")))
    rest = ["post_id", "user_id", "repost_of", "created_at"]
    return (joined.groupBy(*KEY, *rest).agg(first.alias("original"), F.max("is_new").alias("is_new"),
                                            F.max("by_new").alias("by_new"))
            .where(F.col("is_new") | F.coalesce("by_new", F.lit(False))).select(
                *KEY, "post_id", "user_id", "repost_of", F.col("original").isNotNull().alias("found"),
                "original.author_id", (F.unix_seconds("created_at") - F.unix_seconds("original.posted_at"))
                .alias("delay_seconds")))


def start_repost_originals(lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                           batches_per_epoch: int = BATCHES_PER_EPOCH) -> StreamingQuery:
    """Start joining reposts to originals; ``lines`` land in the order of ``received_at``.

    Copies of a line that land within a week of the first count once.  A batch that
    runs again after a failure leaves out what its earlier run wrote.
    """
    seen_root = f"{sink}/posts"
    write_results = batch_writer(f"{sink}/results", KEY, batches_per_epoch)

    def join_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        epoch = batch_id // batches_per_epoch
        posts = checkpointed(earliest_copy(
            parse_posts(batch, ("post_id", "user_id", "created_at", "repost_of")), "post_id"))
        since = posts.agg(F.min("received_at") - BEFORE - AFTER).first()[0]
        earlier = (F.col("epoch") < epoch) | (F.col("batch_id") < batch_id)
        known = read_changelog(spark, seen_root, POST_SCHEMA).where(earlier).drop("epoch", "batch_id", "attempt")
        if since is not None:
            known = known.where(F.col("received_at") >= F.lit(since))
        if epoch and batch_id % batches_per_epoch == 0:
            add_batch(known, seen_root, epoch, OPENING)
        ids = known.where("post_id is not null").groupBy("post_id").agg(F.max("received_at").alias("landed"))
        repeated = (posts["post_id"] == ids["post_id"]) & (posts["received_at"] - BEFORE <= ids["landed"])
        new = checkpointed(posts.join(ids, repeated, "left_anti"))
        write_results(match_originals(new, known), batch_id)
        add_batch(new, seen_root, epoch, batch_id)

    writer = lines.writeStream.foreachBatch(join_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def repost_originals_table(spark: SparkSession, sink: str) -> DataFrame:
    """The current result written by :func:`start_repost_originals`: one row per repost."""
    return current_values(spark, f"{sink}/results", RESULT_SCHEMA, KEY)
