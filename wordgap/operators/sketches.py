"""Frequent items with a guaranteed error bound (mergeable Misra-Gries).

Exact word counts shuffle every distinct word of every partition.  Here each
partition keeps at most ``capacity`` counters per group (Misra-Gries: when
the counters overflow, every counter drops by the (capacity+1)-th largest
value).  A counter never overstates, and understates by at most
``n_p / (capacity + 1)`` where ``n_p`` is the partition's item count.  Summing
the partitions' counters per item is then a normal hash aggregate whose
input is bounded by ``capacity`` rows per partition and group, and its error
is at most ``N / (capacity + 1)`` overall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _summaries(group: str, item: str, capacity: int, with_totals: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: dict[str, pd.Series] = {}
        totals: dict[str, int] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            counts = pdf.groupby([group, item], sort=False, dropna=False).size()
            for g, part in counts.groupby(level=0, sort=False, dropna=False):
                part = part.droplevel(0)
                totals[g] = totals.get(g, 0) + int(part.sum())
                merged = part if g not in kept else kept[g].add(part, fill_value=0)
                if len(merged) > capacity:
                    cut = merged.nlargest(capacity + 1).iloc[-1]
                    merged = merged[merged > cut] - cut
                kept[g] = merged
        for g, s in kept.items():
            # pandas keeps a null group key as NaN; Spark wants None back.
            key = None if isinstance(g, float) and math.isnan(g) else g
            if len(s):
                yield pd.DataFrame({group: pd.Series([key] * len(s), dtype=object),
                                    item: pd.Series(list(s.index), dtype=object),
                                    "est": s.values.astype("int64")})
            if with_totals:
                yield pd.DataFrame({group: pd.Series([key], dtype=object),
                                    item: pd.Series([None], dtype=object),
                                    "est": [totals[g]]})
    return run


def frequent_items(df: DataFrame, group: str, item: str, error: float,
                   with_totals: bool = False) -> DataFrame:
    """Per group, lower-bound counts of frequent items.

    Returns ``(group, item, est)`` with ``f - error * N <= est <= f`` for every
    item whose exact count ``f`` is at least ``error * N`` (``N`` the group's
    item count); rarer items may be missing.  With ``with_totals`` each group
    also has a row with a null item whose ``est`` is exactly ``N``, counted in
    the same pass.  Null items in the input are not counted.
    """
    capacity = math.ceil(1.0 / error)
    schema = f"{group} string, {item} string, est long"
    partial = df.select(group, item).where(F.col(item).isNotNull()) \
        .mapInPandas(_summaries(group, item, capacity, with_totals), schema)
    return partial.groupBy(group, item).agg(F.sum("est").alias("est"))
