"""Named tables in the session catalog.

A table is replaced by writing the new contents to a fresh folder and then
pointing its catalog entry there.  A write that fails leaves the table as it
was, and readers find the old or the new contents, never none.  Entries are
external, so changing one never deletes files; a managed table of the same name
is refused.  The source of a load is only read, never moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def replace_table(spark: SparkSession, df: DataFrame, name: str, location: str,
                  fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``location`` and make ``name`` a table over it.

    Running again with a new location replaces the table's contents instead
    of appending to them.  Returns the table.
    """
    require_external(spark, name)
    df.write.mode("error").format(fmt).save(location)
    return point_table(spark, name, location, df.schema, fmt)


def point_table(spark: SparkSession, name: str, location: str, schema: StructType,
                fmt: str = "parquet") -> DataFrame:
    """Make ``name`` a table over the files in ``location``, which may hold none.

    An entry with the same columns is moved in one step; with other columns it
    is dropped and created anew.
    """
    require_external(spark, name)
    if spark.catalog.tableExists(name):
        columns = [(f.name, f.dataType) for f in spark.table(name).schema]
        if columns == [(f.name, f.dataType) for f in schema]:
            path = location.replace("'", "\\'")
            spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return spark.table(name)
        drop_external_table(spark, name)
    spark.catalog.createTable(name, path=location, source=fmt, schema=schema)
    return spark.table(name)


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop the catalog entry ``name`` if it is an external table.

    Dropping an external table removes only its entry, never its files.  A
    managed table (or a view) of that name is someone else's data: it is
    left alone and the call fails.
    """
    require_external(spark, name)
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def require_external(spark: SparkSession, name: str) -> None:
    """Fail if ``name`` exists and isn't an external table."""
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind != "EXTERNAL":
            raise ValueError(f"{name} is a {kind.lower()} table; refusing to replace it")
