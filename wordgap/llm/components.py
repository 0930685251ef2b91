"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordgap.session import job_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of the links ``a``, ``b`` the smallest node it can reach.

    Returns ``node`` and ``component``, one row per node that has a link.
    Each pass ties the larger neighbours of every node to its smallest one, and
    then the smaller ones, until each component is a star around its smallest
    node; the number of passes grows with the logarithm of the longest chain.
    Links are written to the shared folder after each pass, so a lost executor
    costs no more than one pass.  Only a count and a checksum reach the driver.
    """
    spark = links.sparkSession
    folder = job_dir(spark, "components")
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                         F.least("a", "b").alias("b")).distinct()
    before, turn = None, 0
    while True:
        path = f"{folder}/{turn}"
        links.write.parquet(path)
        links = spark.read.parquet(path)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, turn = state, turn + 1
        links = _tie_smaller(_tie_larger(links))
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())


def _tie_larger(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to its smallest neighbour or itself."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _tie_smaller(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"),
                                                             F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()
