"""Bounded samples for fitting models, the same at every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 1 << 30


def hashed_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """All of ``rows``, or about ``size`` of them chosen by a hash of ``key`` if there are more."""
    share = min(1.0, size / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(key), F.lit(STEPS)) < int(share * STEPS))
