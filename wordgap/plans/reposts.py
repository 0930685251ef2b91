"""Who reposts whom, and how far posts travel.

Reposts name the post they repeat.  All jobs start from posts with repeated
deliveries reduced to the earliest, written once and read for each step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordgap.plans.posts import earliest_copy, parse_posts, raw_lines
from wordgap.session import checkpointed
from wordgap.sources.results import materialize

FIRST_HOUR_US = 3_600_000_000
DAMPING = 0.85


def _unique_posts(spark: SparkSession, tables_dir: str, job: str, columns: list[str]) -> DataFrame:
    posts = parse_posts(raw_lines(spark, tables_dir), ("post_id", "repost_of", *columns))
    unique = earliest_copy(posts, "post_id").select("post_id", "repost_of", *columns)
    return materialize(spark, unique, job, "posts")


def repost_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every reposted post: how often, by how many accounts and how fast.

    The original's author, time and text are null when it isn't on file, and so
    is the count of reposts within its first hour.
    """
    posts = _unique_posts(spark, tables_dir, "repost_reach", ["user_id", "created_at", "text"])
    reposts = posts.where("repost_of is not null").select(
        F.col("repost_of").alias("post_id"), "user_id", "created_at")
    originals = posts.where("post_id is not null").select(
        "post_id", F.col("user_id").alias("author_id"), F.col("created_at").alias("posted_at"), "text")
    delay = F.unix_micros("created_at") - F.unix_micros("posted_at")
    reach = (reposts.join(originals.select("post_id", "posted_at"), "post_id", "left")
             .groupBy("post_id").agg(
                 F.count(F.lit(1)).alias("n_reposts"),
                 F.count_distinct("user_id").alias("n_users"),
                 F.min("created_at").alias("first_repost_at"),
                 F.max("created_at").alias("last_repost_at"),
                 F.when(F.max("posted_at").isNotNull(), F.count_if(delay <= FIRST_HOUR_US))
                 .alias("n_first_hour")))
    return reach.join(originals, "post_id", "left").select(
        "post_id", "author_id", "posted_at", "text", "n_reposts", "n_users", "first_repost_at",
        "last_repost_at", "n_first_hour")


def repost_links(posts: DataFrame) -> DataFrame:
    """``a, b, weight``: how often account ``a`` reposted posts of another account ``b``."""
    authors = posts.where("post_id is not null").select(
        F.col("post_id").alias("repost_of"), F.col("user_id").alias("b"))
    return (posts.select("repost_of", F.col("user_id").alias("a")).join(authors, "repost_of")
            .where("a <> b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("weight")))


def influence(links: DataFrame, rounds: int = 20) -> DataFrame:
    """``user_id, n_reposted, score``: PageRank over weighted links, summing to 1.

    An account passes its score on in proportion to the weights of its links;
    the scores of accounts without links of their own are shared by all.  The
    accounts' scores are written after each round, so no plan grows with the
    rounds; only their count and one sum per round reach the driver.
    """
    out = links.groupBy("a").agg(F.sum("weight").alias("total"))
    links = checkpointed(links.join(out, "a").select("a", "b", "weight",
                                                    (F.col("weight") / F.col("total")).alias("part")))
    received = links.groupBy("b").agg(F.sum("weight").alias("n_reposted"))
    accounts = links.select(F.col("a").alias("user_id"), F.lit(True).alias("reposts")).union(
        links.select("b", F.lit(False))).groupBy("user_id").agg(F.max("reposts").alias("reposts"))
    accounts = checkpointed(accounts.join(received, F.col("user_id") == F.col("b"), "left").select(
        "user_id", "reposts", F.coalesce("n_reposted", F.lit(0)).alias("n_reposted")))
    n = max(accounts.count(), 1)
    scores = accounts.withColumn("score", F.lit(1.0 / n))
    for _ in range(rounds):
        idle = scores.where("not reposts").agg(F.sum("score")).first()[0] or 0.0
        given = (links.join(scores.select(F.col("user_id").alias("a"), "score"), "a")
                 .groupBy("b").agg(F.sum(F.col("score") * F.col("part")).alias("given")))
        score = F.lit((1 - DAMPING) / n + DAMPING * idle / n) + DAMPING * F.coalesce(
            "given", F.lit(0.0))
        scores = checkpointed(accounts.join(given, F.col("user_id") == F.col("b"), "left").select(
            "user_id", "reposts", "n_reposted", score.alias("score")))
    return scores.select("user_id", "n_reposted", "score")


def repost_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts by influence: a repost by an influential account counts for more."""
    return influence(repost_links(_unique_posts(spark, tables_dir, "repost_influence", ["user_id"])))


def core_numbers(links: DataFrame) -> DataFrame:
    """``user_id, n_neighbours, core`` of the accounts that ``links`` (``a, b``) join.

    An account's core is the greatest k for which it belongs to a set of accounts
    that have at least k neighbours each within the set.  Every account starts from
    its number of neighbours.  Each round lowers it to the greatest h for which h
    neighbours are at h or more, until nothing changes; that is the core.
    Neighbours are counted by value before they are put in order, so an account
    linked to very many others has few rows to order.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    both = checkpointed(both)
    accounts = both.groupBy(F.col("a").alias("user_id")).agg(F.count(F.lit(1)).alias("n_neighbours"))
    cores = checkpointed(accounts.withColumn("core", F.col("n_neighbours")))
    total = cores.agg(F.sum("core")).first()[0]
    at_least = F.sum("n").over(Window.partitionBy("a").orderBy(F.desc("core")))
    while total:
        values = both.join(cores.select(F.col("user_id").alias("b"), "core"), "b").groupBy("a", "core").agg(
            F.count(F.lit(1)).alias("n"))
        lowered = values.select("a", F.least("core", at_least).alias("core")).groupBy("a").agg(
            F.max("core").alias("core"))
        cores = checkpointed(lowered.withColumnRenamed("a", "user_id"))
        before, total = total, cores.agg(F.sum("core")).first()[0]
        if total == before:
            break
    return accounts.join(cores.select("user_id", "core"), "user_id")


def repost_cores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep in the tightly knit part of the repost network each account sits."""
    return core_numbers(repost_links(_unique_posts(spark, tables_dir, "repost_cores", ["user_id"])))
