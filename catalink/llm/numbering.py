"""Places of rows in a global order, without bringing a whole group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task numbers, on average.
ROWS_PER_PART = 50_000


def range_bounds(df: DataFrame, column: str, parts: int) -> list[int]:
    """At most parts - 1 ascending cuts that deal the column's values evenly."""
    shares = [i / parts for i in range(1, parts)]
    if not shares:
        return []
    cuts = df.agg(F.percentile_approx(column, shares, 10_000)).first()[0]
    return sorted(set(cuts or []))


def with_rank(df: DataFrame, group: str, rank: str, *order: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in long.

    A group's rows are dealt by a hash of the order columns to parts, which are numbered
    alone and then moved behind the parts before them; a group of any size thus spreads
    over many tasks. Rows equal in the order columns take neighbouring numbers.
    """
    parts = 1 + df.count() // ROWS_PER_PART
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    sizes = dealt.groupBy(group, "_part").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select(
        F.col(group).alias("_group"), F.col("_part").alias("_of"), F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_begin")
    )
    within: Column = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    return (
        dealt.withColumn("_within", within)
        .join(begins, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
        .withColumn(rank, F.col("_begin") + F.col("_within") - 1)
        .drop("_part", "_within", "_group", "_of", "_begin")
    )
