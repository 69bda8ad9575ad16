"""Join helpers that broadcast only sides of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every task.  Dimension rows hold a key and a
# name of at most 255 characters, so this bounds a broadcast at a few hundred MB.
DIMENSION_BROADCAST_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> bool:
    """True if ``df`` has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap on a
    large input and the answer bounds the broadcast size.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    """Hint a broadcast when the caller has proven the side small; otherwise
    leave the choice to the planner and AQE (sort-merge with skew splitting)."""
    return F.broadcast(df) if small else df
