"""Global positions and running sums in a total order without funnelling rows through one task.

``row_number()`` over an unpartitioned window sorts everything in a single
task.  Instead the rows are range-partitioned and sorted, each partition's
size is counted, and a row's position is its partition's offset plus its
index inside the partition.  Only one number per partition reaches the
driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import checkpoint_root

_PID = "__pid"
_MID = "__mid"
_OFF = "__off"


def _in_order(df: DataFrame, order_by: list[Column]) -> DataFrame:
    """Range-partitioned and sorted rows with their partition and an id that grows inside it."""
    checkpoint_root(df.sparkSession)
    tagged = (
        df.orderBy(*order_by)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    # Materialise once so partition boundaries and in-partition indexes stay fixed.
    return tagged.checkpoint(eager=True)


def with_global_position(df: DataFrame, order_by: list[Column], pos_col: str = "pos") -> DataFrame:
    """Add a 0-based position in ``order_by`` order, which must be a total order."""
    tagged = _in_order(df, order_by)
    sizes = {r[_PID]: r["count"] for r in tagged.groupBy(_PID).count().collect()}
    pids = sorted(sizes)
    starts = [0] + list(accumulate(sizes[p] for p in pids))[:-1]
    offsets = df.sparkSession.createDataFrame(list(zip(pids, starts)), f"{_PID} int, {_OFF} bigint")
    # One row per partition: a fixed, small broadcast.
    local_index = F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), _PID)
        .withColumn(pos_col, F.col(_OFF) + local_index)
        .drop(_PID, _MID, _OFF)
    )


def with_running_sums(df: DataFrame, order_by: list[Column], sums: dict[str, str]) -> DataFrame:
    """Add, under each key of ``sums``, the sum of a numeric column over all rows up to this one.

    ``order_by`` must be a total order.  Sums start at zero and skip nulls.
    """
    tagged = _in_order(df, order_by)
    parts = tagged.groupBy(_PID).agg(*(F.coalesce(F.sum(column), F.lit(0)).alias(name) for name, column in sums.items()))
    rows, ahead, carried = sorted(parts.collect()), [0] * len(sums), []
    for pid, *own in rows:
        carried.append((pid, *ahead))
        ahead = [before + more for before, more in zip(ahead, own)]
    numbers = [tuple(type(own)(before) for own, before in zip(row, carry)) for row, carry in zip(rows, carried)]
    offsets = df.sparkSession.createDataFrame(numbers, parts.schema).withColumnsRenamed({name: f"{_OFF}{name}" for name in sums})
    so_far = Window.partitionBy(_PID).orderBy(_MID).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return tagged.join(F.broadcast(offsets), _PID).select(
        *df.columns, *((F.col(f"{_OFF}{name}") + F.coalesce(F.sum(column).over(so_far), F.lit(0))).alias(name)
                       for name, column in sums.items()))
