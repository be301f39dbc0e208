"""Small plan-building helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per-group tables (one row per group) are broadcast to the rows they annotate
# when they hold at most this many rows; beyond it the join shuffles, and AQE
# splits a hot group's partition.
BROADCAST_MAX_ROWS = 250_000


def join_per_group(big: DataFrame, per_group: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join rows to a materialised per-group table, broadcasting it when small.

    ``per_group`` should be cheap to count (checkpointed or a small aggregate),
    since its row count is the size check that decides the broadcast.
    """
    if per_group.count() <= BROADCAST_MAX_ROWS:
        per_group = F.broadcast(per_group)
    return big.join(per_group, on=list(on), how=how)
