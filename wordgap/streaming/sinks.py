"""Exactly-once changelog sink for streaming aggregates in update mode.

Structured Streaming keeps the aggregate state in its checkpoint; each
micro-batch emits the keys it changed.  ``foreachBatch`` may run a batch again
after a failure, so every run of a batch is an attempt with a folder of its own,
and is recorded as finished once its rows are written.  Readers see one finished
attempt per batch: half-written and repeated attempts never count.

Batches are grouped in epochs.  The first batch of an epoch also writes the
current value of every key, so readers need no epoch before the latest, and
nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCHES_PER_EPOCH = 100
#: Stands for a batch number where an epoch's opening values are recorded.
OPENING = -1
_FINISHED = "epoch long, batch_id long, attempt string"


def batch_writer(root: str, keys: list[str],
                 batches_per_epoch: int = BATCHES_PER_EPOCH) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds each batch's rows to the changelog ``root``."""
    def write(df: DataFrame, batch_id: int) -> None:
        epoch = batch_id // batches_per_epoch
        if epoch and batch_id % batches_per_epoch == 0:
            schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
            add_batch(current_values(df.sparkSession, root, schema, keys), root, epoch, OPENING)
        add_batch(df, root, epoch, batch_id)
    return write


def add_batch(df: DataFrame, root: str, epoch: int, batch_id: int) -> None:
    """Write one attempt at a batch to the changelog, and record it once it is finished."""
    attempt = uuid.uuid4().hex
    df.write.mode("error").parquet(
        f"{root}/rows/epoch={epoch}/batch_id={batch_id}/attempt={attempt}")
    record = df.sparkSession.createDataFrame([(epoch, batch_id, attempt)], _FINISHED)
    record.coalesce(1).write.mode("append").parquet(f"{root}/finished")


def read_changelog(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows of the latest epoch, one finished attempt per batch, with ``batch_id``.

    Before the first batch has finished the changelog is empty.
    """
    try:
        finished = spark.read.schema(_FINISHED).parquet(f"{root}/finished")
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, {_FINISHED}")
    epoch = finished.where(F.col("batch_id") == OPENING).agg(F.max("epoch")).first()[0] or 0
    chosen = (finished.where(F.col("epoch") >= epoch).groupBy("epoch", "batch_id")
              .agg(F.min("attempt").alias("attempt")))
    rows = spark.read.schema(f"{schema}, {_FINISHED}").parquet(f"{root}/rows")
    return rows.where(F.col("epoch") >= epoch).join(
        chosen, ["epoch", "batch_id", "attempt"], "left_semi")


def current_values(spark: SparkSession, root: str, schema: str, keys: list[str]) -> DataFrame:
    """Per key, the row written by the latest batch that changed it."""
    log = read_changelog(spark, root, schema)
    w = Window.partitionBy(*keys).orderBy(F.col("epoch").desc(), F.col("batch_id").desc())
    return (log.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .drop("_rn", "epoch", "batch_id", "attempt"))
