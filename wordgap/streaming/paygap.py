"""Streaming upsert of pay-gap returns into the current-returns table.

Returns arrive in any order.  Each micro-batch is merged into the table by the
rule of the batch job in :mod:`wordgap.plans.paygap`: the latest submission of a
key wins, and equal copies are one.  Merging the same returns again changes
nothing, so a batch that is run again after a failure is harmless, and the
stream keeps no state but its progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wordgap.plans.paygap import upsert_returns


def start_returns_upsert(returns: DataFrame, table: str, location: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start merging arriving returns into the catalog table ``table`` below ``location``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_returns(batch.sparkSession, batch, table, location)

    writer = returns.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
