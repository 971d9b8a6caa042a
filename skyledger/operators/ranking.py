"""Dense ranking that scales past what one task can hold.

A window ordered over a whole table (or over one huge partition key) moves
every row into a single task.  Here distinct values are range-partitioned
and sorted, each task numbers its slice, and a small table of per-slice
counts turns the local numbers into global dense ranks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.sources.tables import materialize


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]):
    if not cols:
        return F.lit(True)
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def dense_rank_desc(df: DataFrame, value_col: str, partition_cols: list[str] | None = None,
                    rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: dense rank of ``value_col`` descending within ``partition_cols``.

    Equal values share a rank; NULL values get a NULL rank.  Partition keys
    compare NULL-safely.  The input is computed once: means of doubles may
    differ in the last bit between two runs, and would then find no rank.
    """
    df = materialize(df)
    keys = list(partition_cols or [])
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col(value_col).desc()]
    distinct_values = (df.where(F.col(value_col).isNotNull())
                       .select(*keys, value_col).distinct())
    numbered = (distinct_values.repartitionByRange(*order)
                .sortWithinPartitions(*order)
                .withColumn("_slice", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id()))
    numbered = materialize(numbered)
    slices = numbered.groupBy("_slice", *keys).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # One row per (slice, key): bounded by the number of slices plus keys.
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1) if keys else Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    slices = slices.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    s, n = slices.alias("s"), numbered.alias("n")
    cond = (F.col("n._slice") == F.col("s._slice"))
    for k in keys:
        cond = cond & F.col(f"n.{k}").eqNullSafe(F.col(f"s.{k}"))
    ranks = n.join(s, cond).select(
        *[F.col(f"n.{k}").alias(k) for k in keys], F.col(f"n.{value_col}").alias(value_col),
        (F.col("s._before") + F.col("n._pos") - F.col("s._first") + 1).cast("int").alias(rank_col))
    left, right = df.alias("l"), ranks.alias("r")
    cond = F.col(f"l.{value_col}") == F.col(f"r.{value_col}")
    for k in keys:
        cond = cond & F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}"))
    return left.join(right, cond, "left").select("l.*", F.col(f"r.{rank_col}"))
