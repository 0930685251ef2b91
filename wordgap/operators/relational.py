"""Relational building blocks: extremes, top-k, range joins, latest-per-key.

All of them are plain DataFrame plans.  None collects data to the driver, and
none puts an unbounded group into one task: per-group maxima are aggregated
(with map-side partial aggregation) and joined back, top-k per group keeps a
partial limit on the map side, and range joins turn into broadcast hash joins
on a bucket number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def evaluate_once(df: DataFrame, keep: list[str], computed: list[Column]) -> DataFrame:
    """Select ``keep`` plus ``computed`` (aliased) columns, each evaluated once.

    Catalyst pushes a filter on a computed column below the projection that
    computes it, repeating an expensive expression (a JSON parse, a
    tokeniser) in both places.  Here the computed columns leave through a
    one-row ``inline`` generator, which filters cannot pass.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*computed))))


def rows_at_extreme(df: DataFrame, value: Column, how: str = "max",
                    where: Column | None = None) -> DataFrame:
    """Rows whose ``value`` equals its global max or min, keeping all ties.

    The extreme is an uncorrelated scalar subquery: Spark computes it in its
    own small job and the outer scan becomes a plain filter, with no join and
    no shuffle.  ``where`` restricts the rows the extreme is taken over (the
    returned rows satisfy it too).  If every value is null, nothing matches.
    """
    agg = F.max if how == "max" else F.min
    base = df if where is None else df.where(where)
    extreme = base.select(agg(value)).scalar()
    return base.where(value == extreme)


def rows_at_group_extreme(df: DataFrame, group: list[str], value: Column,
                          how: str = "max") -> DataFrame:
    """Rows whose ``value`` equals the max or min of their group, ties kept.

    The per-group extreme is a hash aggregate (partial on the map side, so a
    group holding most rows costs no more than any other), joined back as an
    equi-join on (group, value): a hot group's rows spread over the join by
    their values, and only the matching ones meet.  Groups whose values are
    all null give no rows.
    """
    agg = F.max if how == "max" else F.min
    extremes = df.groupBy(*group).agg(agg(value).alias("_wg_value"))
    return df.withColumn("_wg_value", value).join(extremes, [*group, "_wg_value"], "inner") \
        .drop("_wg_value")


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows by ``order`` (a total order), optionally ranked 1..k.

    Planned as ``TakeOrderedAndProject``: each partition keeps its own top k,
    so only k rows per partition reach the final task.
    """
    head = df.orderBy(*order).limit(k)
    if rank_col is None:
        return head
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], k: int, order: list[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, ranked 1..k.

    Spark plans ``row_number() <= k`` as a partial ``WindowGroupLimit`` before
    the shuffle and a final one after it, so each map task sends at most k
    rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))


def range_join(df: DataFrame, dim: DataFrame, value: str, lo: str, hi: str,
               bucket_width: int = 10, how: str = "inner",
               only_if: Column | None = None) -> DataFrame:
    """Join each row to every ``dim`` row with ``lo <= value <= hi``.

    Both bounds are inclusive and overlapping ranges give several rows.  The
    dimension is small and of fixed size (its rows are ranges, not facts), so
    it is broadcast.  Each range is listed under every bucket
    ``floor(x / bucket_width)`` it touches, which turns the theta join into a
    broadcast hash join on the bucket plus the exact bound check, instead of
    a nested-loop join.  ``how`` is ``inner`` or ``left`` (unmatched rows
    kept with null dimension columns); ``only_if``, a condition on ``df``,
    keeps rows that fail it from matching at all.
    """
    width = F.lit(bucket_width)
    buckets = dim.withColumn(
        "_wg_bucket",
        F.explode(F.sequence(F.floor(F.col(lo) / width), F.floor(F.col(hi) / width))))
    left = df.withColumn("_wg_bucket", F.floor(F.col(value) / width))
    cond = ((left["_wg_bucket"] == buckets["_wg_bucket"])
            & (left[value] >= buckets[lo]) & (left[value] <= buckets[hi]))
    if only_if is not None:
        cond = cond & only_if
    return left.join(F.broadcast(buckets), cond, how).drop("_wg_bucket")


def latest_per_key(df: DataFrame, keys: list[str], latest: str) -> DataFrame:
    """One row per key: the one with the greatest ``latest`` column.

    Ties are broken by the remaining columns (greatest first), so the pick is
    deterministic and merging the same rows again changes nothing.  The
    ``row_number() = 1`` filter runs as a partial group limit before the
    shuffle, so a key's copies are reduced on the map side.
    """
    rest = [c for c in df.columns if c not in keys and c != latest]
    order = [F.col(latest).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in rest]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_wg_rn", F.row_number().over(w)).where("_wg_rn = 1").drop("_wg_rn")
