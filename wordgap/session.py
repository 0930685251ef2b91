"""Session helpers: shared work folders and a local session for development.

Jobs that must write (result folders, tables, checkpoints, stream progress)
write below the shared folder that the cluster names in
``spark.checkpoint.dir``.  The library reads that setting from the session, and
a missing setting is an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the directory given to ``SparkContext.setCheckpointDir``, and
    raises when neither is configured.
    """
    sc = spark.sparkContext
    value = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if value and not sc.getCheckpointDir():
        sc.setCheckpointDir(value)
    value = value or sc.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set: name a folder there that all "
                           "executors share, for results and checkpoints")
    return value.rstrip("/")


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of a job, below the shared root."""
    return f"{shared_root(spark)}/wordgap/{job}/{run_id or uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read from there, its lineage cut."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def local_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, **conf: str) -> SparkSession:
    """A session tuned for development on one machine.

    Adaptive execution stays on so shuffle partitions coalesce and skewed
    joins split at run time; the web UI stays off.  ``conf`` adds settings,
    with dots written as ``__`` (``spark__sql__warehouse__dir="/tmp/wh"``).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName("wordgap")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
