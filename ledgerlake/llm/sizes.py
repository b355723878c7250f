"""Broadcast a table only when its measured size allows it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.config import broadcast_limit


def small_side(stored: DataFrame, row_bytes: int) -> DataFrame:
    """``stored`` marked for broadcast when its rows fit the limit, else as it is for a shuffle join.

    Pass a checkpointed or written table, since its rows are counted.
    """
    fits = stored.count() * row_bytes <= broadcast_limit(stored.sparkSession)
    return F.broadcast(stored) if fits else stored
