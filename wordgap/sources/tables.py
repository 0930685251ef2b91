"""Reading the input tables.

Every input is a Parquet table in one folder, ``<folder>/<name>.parquet``.
Reads stay lazy: the queries select only the columns they use, so Spark
prunes the scan (``ReadSchema``) and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TWEET_LINES = "tweet_lines"
TWEET_ARCHIVE = "tweet_archive"
BITEXT_LINES = "bitext_lines"
GAP_REPORTS = "gap_reports"
SIC_SECTIONS = "sic_sections"
PRONOUN_LIST = "pronoun_list"
MAP_OUTPUT = "map_output"


def read_table(spark: SparkSession, tables_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read one Parquet table of the folder ``tables_dir``.

    With ``spread``, a scan that yields fewer partitions than the session's
    default parallelism (a small file with one row group is read by one
    task) is redistributed round-robin, so per-row work such as JSON parsing
    or tokenising uses every core.  A large table already has at least that
    many splits and is left alone, so this never adds a shuffle at scale.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return spread_partitions(df) if spread else df


def spread_partitions(df: DataFrame) -> DataFrame:
    """Round-robin a DataFrame with fewer partitions than the default parallelism."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
