"""Writing job results once and handing them on.

A job's plan runs once: its result is written as Parquet to a fresh folder
below the shared root and read back, which also cuts the lineage.  Text
renderings (``key<sep>count`` part files, report lines) are then written from
that small copy instead of recomputing the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordgap.session import job_dir


def materialize(spark: SparkSession, df: DataFrame, job: str, name: str = "result",
                run_dir: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``<run>/<name>`` and return it read back."""
    base = run_dir or job_dir(spark, job)
    path = f"{base}/{name}"
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)
