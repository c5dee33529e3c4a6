"""Distributed 1-based positions in a total order, without a single-partition window.

A window with an ORDER BY and no PARTITION BY moves every row into one task.
Instead the rows are range-partitioned on the order and sorted inside each
partition; each row's place is its index in its partition plus the row counts
of the partitions before it. The rows are written once with these indexes: a
range shuffle samples its own boundaries whenever it runs, so rows and counts
from two runs would not fit together. The offsets table has one row per partition, so
broadcasting it is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalink.sinks.scratch import saved

_LOW_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_position(
    df: DataFrame, order: Sequence[Column], pos_col: str = "pos", num_partitions: int | None = None
) -> DataFrame:
    """``df`` plus ``pos_col``: the 1-based place of each row in ``order``, as a long.

    Rows equal in every order column get consecutive places in some order.
    The explicit partition count keeps adaptive execution from coalescing
    the range shuffle, so partition ids stay aligned with the ranges.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = saved(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", 33))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1)
    )
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    out = ranged.join(F.broadcast(offsets), "_pid").withColumn(pos_col, F.col("_off") + F.col("_local"))
    return out.drop("_mid", "_pid", "_local", "_off")
