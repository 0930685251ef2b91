"""Cut documents into slices of neighbouring ids, each of about the same size.

Slices rise with ``doc_id``, so work that depends on the order of documents can
run slice by slice.  The cuts come from approximate quantiles of the ids, at
most ``MAX_BOUNDS`` numbers whatever the size of the table, and from even steps
between two quantiles.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BOUNDS = 1000
LAST_ID = (1 << 63) - 1


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` starts with it."""
    while any(column.lower().startswith(name) for column in docs.columns):
        name += "_"
    return name


def text_bytes(docs: DataFrame) -> int:
    """Bytes of text in ``docs``; nulls count nothing."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def with_slices(docs: DataFrame, count: int, name: str) -> DataFrame:
    """Add the column ``name``: a slice number from 0 to about ``count``.

    A smaller ``doc_id`` never has a larger slice, and equal ids share one.
    Null ids come last.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID))
    cuts = min(count, MAX_BOUNDS)
    shares = [i / cuts for i in range(cuts + 1)]
    found = docs.agg(F.percentile_approx("doc_id", shares, 10 * MAX_BOUNDS)).first()[0]
    bounds = sorted(set(found or ()))
    if len(bounds) < 2 or count < 2:
        return docs.withColumn(name, F.lit(0).cast("long"))
    steps = math.ceil(count / cuts)
    splits = sorted({-math.inf, *map(float, bounds[1:-1]), math.inf})
    places = f"{name}_id"
    numbered = Bucketizer(splits=splits, inputCol=places, outputCol=name).transform(
        docs.withColumn(places, key.cast("double")))
    low = _pick([float(bounds[0]), *splits[1:-1]], name)
    high = _pick([*splits[1:-1], float(bounds[-1]) + 1], name)
    step = F.floor((F.col(places) - low) / (high - low) * steps)
    slice_number = F.col(name).cast("long") * steps + F.greatest(
        F.lit(0), F.least(step, F.lit(steps - 1)))
    return numbered.withColumn(name, slice_number.cast("long")).drop(places)


def _pick(values: list[float], index: str) -> Column:
    return F.element_at(F.lit(values), F.col(index).cast("int") + 1)
